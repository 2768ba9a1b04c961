"""Preparing text corpora for language-model training.

Near-duplicate groups, token counts that follow edits, source mixing, licence scans, sequence
packing, URL verdicts, a quality classifier, fingerprints, quality rules, language identification,
phrase collocations, ranked search and groups of near vectors. Every operator takes and returns
DataFrames; `jobs` runs them over stored tables.
"""
