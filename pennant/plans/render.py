"""HTML rendering of the recap as Spark jobs.

Every fragment is a column expression over one row or a fold over a small, ordered group;
a league's document is assembled by grouped folds, so nothing is collected to the driver.
Data text is always HTML-escaped; numbers print with at most two decimals and no trailing
zeros; NULL prints empty.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant import config
from pennant.functions import columns as C
from pennant.functions import html as H
from pennant.operators.skew import salted_join



def _sides() -> Column:
    """A game's two sides in display order: home, then away."""
    return F.array(
        F.struct(F.lit(0).alias("side_order"), F.lit("home").alias("side"), F.col("home_team_id").alias("team_id")),
        F.struct(F.lit(1).alias("side_order"), F.lit("away").alias("side"), F.col("away_team_id").alias("team_id")),
    )

CATEGORY_ORDER = {"top_hitter": 0, "top_pitcher": 1, "worst": 2}

LUCK_HEADER = "<tr><th>Team Name</th><th>Actual Record</th><th>Adjusted Record</th><th>Luck Points</th></tr>"

STYLE = """
:root { --line: #d5d9de; --accent: #14532d; }
body { font: 15px/1.5 system-ui, sans-serif; padding: 0 1rem; }
h1, h2 { color: var(--accent); }
h2 { border-top: 2px solid var(--line); padding-top: 1rem; }
table { border-spacing: 0; font-variant-numeric: tabular-nums; }
th { text-align: left; border-bottom: 2px solid var(--accent); }
th, td { padding: .3em .9em .3em 0; }
tr:nth-child(even) td { background: #f6f8f7; }
.box-score { display: block; overflow-x: auto; }
.team-header { font-weight: bold; }
""".strip()


def fill(template: str, week: Column) -> Column:
    """`template` with {week} replaced by the week number."""
    return F.replace(F.lit(template), F.lit("{week}"), week.cast("string"))


def message_texts(weeks: DataFrame, texts: config.Texts = config.TEXTS) -> DataFrame:
    """Subject, heading, greeting and introduction per reported (league_id, week_num)."""
    return weeks.select(
        "league_id",
        "week_num",
        *[fill(text, F.col("week_num")).alias(name) for name, text in asdict(texts).items()],
    )


def report_titles(weeks: DataFrame, texts: config.Texts = config.TEXTS) -> DataFrame:
    """Subject and heading per reported (league_id, week_num)."""
    return message_texts(weeks, texts).select("league_id", "week_num", "subject", "heading")


def title_block(heading: Column) -> Column:
    return H.tag("h1", heading)


def matchup_heading(home_name: Column, away_name: Column) -> Column:
    return F.concat(F.lit("<h2>"), H.escape(home_name), F.lit(" vs "), H.escape(away_name), F.lit("</h2>"))


def html_text_blocks(titles: DataFrame, week_games: DataFrame) -> DataFrame:
    """Title block per reported league-week and 'home vs away' heading per game:
    league_id, week_num, kind, matchup_id, html."""
    title_rows = titles.select(
        "league_id",
        "week_num",
        F.lit("title").alias("kind"),
        F.lit(None).cast("bigint").alias("matchup_id"),
        title_block(F.col("heading")).alias("html"),
    )
    game_rows = week_games.select(
        "league_id",
        F.col("matchup_period_id").alias("week_num"),
        F.lit("matchup").alias("kind"),
        "matchup_id",
        matchup_heading(F.col("home_team_name"), F.col("away_team_name")).alias("html"),
    )
    return title_rows.unionByName(game_rows)


def luck_table(chart: DataFrame, keys: tuple[str, ...] = ("league_id", "week_num")) -> DataFrame:
    """The luck chart of each group of `keys` as an HTML table in standing order."""
    rows = chart.select(
        *keys,
        "standing",
        H.cells(
            "td",
            [
                H.escape(F.col("team_name")),
                H.escape(F.col("actual_record")),
                H.escape(F.col("adjusted_record")),
                H.escape(F.col("luck_points").cast("string")),
            ],
        ).alias("row_html"),
    )
    body = H.ordered_fold(rows, list(keys), "standing", "row_html", "_body", chunk_width=config.FOLD_CHUNK)
    return body.select(
        *keys,
        F.concat(F.lit("<table>" + LUCK_HEADER), F.col("_body"), F.lit("</table>")).alias("html"),
    )


def performer_rows(top: DataFrame, worst: DataFrame) -> DataFrame:
    """Top and worst performers as one list with category ('top_hitter', 'top_pitcher',
    'worst') and rank."""
    tops = top.select(
        "league_id",
        "week_num",
        "team_id",
        "team_name",
        F.when(F.col("position") == config.PITCHER, F.lit("top_pitcher")).otherwise(F.lit("top_hitter")).alias(
            "category"
        ),
        "rank",
        "player_id",
        "player_name",
        "point_total",
    )
    worst_rows = worst.select(
        "league_id",
        "week_num",
        "team_id",
        "team_name",
        F.lit("worst").alias("category"),
        F.lit(1).alias("rank"),
        "player_id",
        "player_name",
        "point_total",
    )
    return tops.unionByName(worst_rows)


def _category_order(category: Column) -> Column:
    out = F.lit(None).cast("int")
    for name, pos in sorted(CATEGORY_ORDER.items(), key=lambda kv: kv[1], reverse=True):
        out = F.when(category == name, F.lit(pos)).otherwise(out)
    return out


def performer_blocks(top: DataFrame, worst: DataFrame) -> DataFrame:
    """Per team of each reported week: its header, then top hitters, top pitchers and the
    worst player, each list only when non-empty. Columns: league_id, week_num, team_id, html.

    Each team holds at most 2k + 1 lines, so the per-team fold is small.
    """
    lines = performer_rows(top, worst).select(
        "league_id",
        "week_num",
        "team_id",
        "team_name",
        F.struct(
            _category_order(F.col("category")).alias("c"),
            F.col("rank").alias("r"),
            H.escape(C.player_line(F.col("player_name"), F.col("point_total"))).alias("line"),
        ).alias("entry"),
    )
    grouped = lines.groupBy("league_id", "week_num", "team_id").agg(
        F.first("team_name").alias("team_name"), F.sort_array(F.collect_list("entry")).alias("entries")
    )

    def section(pos: int, title: str) -> Column:
        picked = F.filter(F.col("entries"), lambda e: e["c"] == pos)
        text = F.array_join(F.transform(picked, lambda e: e["line"]), "<br>")
        return F.when(F.size(picked) > 0, F.concat(F.lit(f"<p><b>{title}</b><br>"), text, F.lit("</p>")))

    html = F.concat_ws(
        "",
        F.concat(F.lit("<div class='team-header'>"), H.escape(F.col("team_name")), F.lit("</div>")),
        section(0, "Top Hitters:"),
        section(1, "Top Pitchers:"),
        section(2, "Bum of the Week:"),
    )
    return grouped.select("league_id", "week_num", "team_id", html.alias("html"))


def game_sides(week_games: DataFrame) -> DataFrame:
    """Each game's two sides: league_id, week_num, matchup_id, side_order, side, team_id."""
    return week_games.select(
        "league_id", F.col("matchup_period_id").alias("week_num"), "matchup_id", F.explode(_sides()).alias("s")
    ).select("league_id", "week_num", "matchup_id", "s.side_order", "s.side", "s.team_id")


def matchup_box_join(week_games: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per game and side, that team's box-score row, matched by team id."""
    return game_sides(week_games).join(scoring, ["league_id", "week_num", "team_id"], "inner").select(
        "league_id",
        "week_num",
        "matchup_id",
        "side",
        "team_id",
        "team_name",
        "day_points",
        "total",
        "offense",
        "pitching",
        "side_order",
    )


def matchup_performer_join(week_games: DataFrame, top: DataFrame, worst: DataFrame) -> DataFrame:
    """Per game and side, that team's top hitters, top pitchers and worst player."""
    people = performer_rows(top, worst).drop("team_name")
    return game_sides(week_games).join(people, ["league_id", "week_num", "team_id"], "inner").select(
        "league_id",
        "week_num",
        "matchup_id",
        "side",
        "team_id",
        "category",
        "rank",
        "player_id",
        "player_name",
        "point_total",
    )


def box_tables(box: DataFrame) -> DataFrame:
    """Per game, its box-score table: Team Name, Day 1..N, Total, Offense, Pitching, where N
    is the longest week of the rows; missing cells are empty."""
    entries = box.groupBy("league_id", "week_num", "matchup_id").agg(
        F.sort_array(
            F.collect_list(F.struct("side_order", "team_name", "day_points", "total", "offense", "pitching"))
        ).alias("rows")
    )
    n = F.coalesce(F.array_max(F.transform(F.col("rows"), lambda r: F.size(r["day_points"]))), F.lit(0))
    day_numbers = F.transform(F.array_repeat(F.lit(0), n), lambda x, i: i + 1)
    header = F.concat(
        F.lit("<tr><th>Team Name</th>"),
        F.array_join(F.transform(day_numbers, lambda d: F.concat(F.lit("<th>Day "), d.cast("string"), F.lit("</th>"))), ""),
        F.lit("<th>Total</th><th>Offense</th><th>Pitching</th></tr>"),
    )

    def row_html(r: Column) -> Column:
        days = F.transform(
            day_numbers,
            lambda d: H.tag("td", H.escape(C.plain_number(F.get(r["day_points"], d - 1)))),
        )
        return F.concat(
            F.lit("<tr>"),
            H.tag("td", H.escape(r["team_name"])),
            F.array_join(days, ""),
            H.tag("td", C.plain_number(r["total"])),
            H.tag("td", C.plain_number(r["offense"])),
            H.tag("td", C.plain_number(r["pitching"])),
            F.lit("</tr>"),
        )

    body = F.array_join(F.transform(F.col("rows"), row_html), "")
    return entries.select(
        "league_id",
        "week_num",
        "matchup_id",
        F.concat(F.lit("<table class='box-score'>"), header, body, F.lit("</table>")).alias("table_html"),
    )


EMPTY_BOX = "<table class='box-score'><tr><th>Team Name</th><th>Total</th><th>Offense</th><th>Pitching</th></tr></table>"


def matchup_summary(week_games: DataFrame, scoring: DataFrame, blocks: DataFrame) -> DataFrame:
    """One section per game: heading, box score of both sides, home then away performers.

    A side without a box-score row is absent from the table but keeps its performer block.
    Columns: league_id, week_num, matchup_id, home_team_id, away_team_id, html.
    """
    tables = box_tables(matchup_box_join(week_games, scoring))
    home = blocks.select(
        "league_id", "week_num", F.col("team_id").alias("home_team_id"), F.col("html").alias("_home_html")
    )
    away = blocks.select(
        "league_id", "week_num", F.col("team_id").alias("away_team_id"), F.col("html").alias("_away_html")
    )
    g = week_games.select(
        "league_id",
        F.col("matchup_period_id").alias("week_num"),
        "matchup_id",
        "home_team_id",
        "away_team_id",
        matchup_heading(F.col("home_team_name"), F.col("away_team_name")).alias("_heading"),
    )
    joined = (
        g.join(tables, ["league_id", "week_num", "matchup_id"], "left")
        .join(home, ["league_id", "week_num", "home_team_id"], "left")
        .join(away, ["league_id", "week_num", "away_team_id"], "left")
    )
    html = F.concat(
        F.col("_heading"),
        F.coalesce(F.col("table_html"), F.lit(EMPTY_BOX)),
        F.coalesce(F.col("_home_html"), F.lit("")),
        F.coalesce(F.col("_away_html"), F.lit("")),
    )
    return joined.select("league_id", "week_num", "matchup_id", "home_team_id", "away_team_id", html.alias("html"))


def report_document(titles: DataFrame, tables: DataFrame, summaries: DataFrame) -> DataFrame:
    """A styled HTML page per reported (league_id, week_num) of the message texts: title, greeting, introduction,
    luck chart, then one section per game in matchup_id order. Columns: league_id,
    week_num, subject, html."""
    games_html = H.ordered_fold(
        summaries, ["league_id", "week_num"], "matchup_id", "html", "_games", chunk_width=config.FOLD_CHUNK
    )
    page = (
        titles.join(tables.withColumnRenamed("html", "_table"), ["league_id", "week_num"], "left")
        .join(games_html, ["league_id", "week_num"], "left")
    )
    html = F.concat(
        F.lit(f"<html><head><meta charset='utf-8'><style>\n{STYLE}\n</style></head><body>"),
        title_block(H.escape(F.col("heading"))),
        H.tag("p", H.escape(F.col("greeting"))),
        H.tag("p", H.escape(F.col("introduction"))),
        F.coalesce(F.col("_table"), F.lit("")),
        F.coalesce(F.col("_games"), F.lit("")),
        F.lit("</body></html>"),
    )
    return page.select("league_id", "week_num", "subject", html.alias("html"))


def luck_chart_display(chart: DataFrame) -> DataFrame:
    """The luck chart under its display labels; ids dropped, standing kept for the order."""
    return chart.select(
        "league_id",
        "standing",
        F.col("team_name").alias("Team Name"),
        F.col("actual_record").alias("Actual Record"),
        F.col("adjusted_record").alias("Adjusted Record"),
        F.col("luck_points").alias("Luck Points"),
    )


def box_score_display(scoring: DataFrame) -> DataFrame:
    """Box scores as labelled cells: league_id, week_num, team_id, team_name, place, label, points.

    Each team has 'Day 1' to 'Day N', 'Total', 'Offense' and 'Pitching', where N is the number of
    days of the league's team with most; a day that a team lacks is NULL.
    """
    size = F.coalesce(F.greatest(F.size("day_points"), F.lit(0)), F.lit(0))
    longest = scoring.groupBy("league_id", "week_num").agg(F.max(size).alias("_days"))

    def cell(label: Column, points: Column) -> Column:
        return F.struct(label.alias("label"), points.cast("decimal(22,2)").alias("points"))

    numbers = F.when(F.col("_days") > 0, F.sequence(F.lit(1), F.col("_days"))).otherwise(F.array().cast("array<int>"))
    days = F.transform(numbers, lambda i: cell(F.concat(F.lit("Day "), i.cast("string")), F.get("day_points", i - 1)))
    sums = F.array(*[cell(F.lit(c.capitalize()), F.col(c)) for c in ("total", "offense", "pitching")])
    rows = salted_join(scoring, longest, ["league_id", "week_num"], "inner", salt_by=["team_id"])
    cells = rows.select("league_id", "week_num", "team_id", "team_name", F.posexplode(F.concat(days, sums)).alias("_at", "_cell"))
    return cells.select(
        "league_id", "week_num", "team_id", "team_name", (F.col("_at") + 1).alias("place"), "_cell.label", "_cell.points"
    )
