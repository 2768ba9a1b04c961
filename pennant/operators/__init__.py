"""DataFrame -> DataFrame building blocks of the recap.

Every operator keys its groupings, windows and joins by league (and week where it is weekly),
so all leagues are computed in one job.
"""
