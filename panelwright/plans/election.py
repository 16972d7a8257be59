"""Building the state-by-election panel from its raw sources.

Each function takes source DataFrames and returns a lazy DataFrame, so the
whole panel is one Spark plan that Catalyst can prune and push filters
through.  The sources are election returns, national polls with a rule
table that labels nominees, two turnout feeds, district economic accounts
with a patch table, district population counts, and a state code table.

State names are lower-cased so the differently cased sources agree; state
keys match NULL to NULL (an unknown state code gives a NULL name).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.numeric import gross_up, safe_divide
from panelwright.functions.text import clean_numeric, lower_keys
from panelwright.operators.aggregate import cell_sum, group_sum, group_sum_numeric, pivot_wide, strict_sum
from panelwright.operators.panel import composition_shares, labelled_difference, trend_extrapolate
from panelwright.operators.relational import code_lookup, join_null_safe
from panelwright.operators.rows import classify_rules, drop_incomplete, patch_values
from panelwright.operators.sets import union_by_name, union_many
from panelwright.operators.window import top_by_average_rank

log = logging.getLogger(__name__)

NATIONAL = "United States"
LINE = ["year", "state", "candidate", "party_detailed", "party_simplified", "writein"]
PARTIES = {"DEMOCRAT": "democrat", "REPUBLICAN": "republican", "LIBERTARIAN": "libertarian", "OTHER": "other"}
STEP = 4
LATEST_YEAR = 2024
AGE_SEX_SHARES = [
    "population_0_4", "population_5_17", "population_18_24", "population_25_44",
    "population_45_64", "population_65", "population_under_18", "population_18_54",
    "population_55", "male_population", "female_population",
]
OVERLAPPING_BANDS = ["population_under_18", "population_18_54", "population_55"]
RACE_SHARES = [
    "white_alone", "black_alone", "native_alone", "asian_alone", "pacific_alone",
    "other_race_alone", "two_or_more_races", "not_hispanic", "hispanic",
]
PANEL_COLUMNS = [
    "year", "state", "total_votes", "nat_poll_margin", "state_prev_margin", "vep",
    "total_potential_workers", "personal_income_capita",
    *[c for c in AGE_SEX_SHARES if c not in OVERLAPPING_BANDS],
    *RACE_SHARES, "turnout_percentage",
]


# --- election returns -------------------------------------------------------


def latest_returns(returns: DataFrame) -> DataFrame:
    """One row per candidate line: the row of its highest ``version``.

    A line is (year, state, candidate, party_detailed, party_simplified,
    writein) with NULL equal to NULL.  The newest release is picked with one
    aggregation of ``max(struct(version, ...))``, which Spark combines map
    side, so a state with thousands of lines never lands whole in one task.
    Exact repeats collapse; among differing rows of the top version the
    largest by column order is kept (see ``conflicting_releases``).
    """
    rest = [c for c in returns.columns if c not in LINE]
    newest = returns.groupBy(*LINE).agg(F.max(F.struct("version", *[c for c in rest if c != "version"])).alias("_pw_row"))
    return newest.select(*[F.col(c) if c in LINE else F.col(f"_pw_row.{c}").alias(c) for c in returns.columns])


def conflicting_releases(returns: DataFrame) -> int:
    """Count lines whose highest version holds differing rows, and log them."""
    per_version = returns.distinct().groupBy(*LINE, "version").count()
    top = per_version.groupBy(*LINE).agg(F.max_by("count", "version").alias("rows_at_top"))
    n = top.filter(F.col("rows_at_top") > 1).count()
    if n:
        log.warning("%d candidate lines hold differing rows in their newest release", n)
    return n


def _with_share(latest: DataFrame) -> DataFrame:
    return latest.withColumn("state", lower_keys("state")).withColumn(
        "share", safe_divide("candidatevotes", "totalvotes")
    )


def party_share_pivot(latest: DataFrame) -> DataFrame:
    """Vote share of each simplified party per (year, state), one column each.

    A party without lines has share 0; a NULL vote count among its lines
    gives NULL; a zero total gives NULL.
    """
    keyed = latest.withColumn("state", lower_keys("state"))
    wide = pivot_wide(
        keyed, ["year", "state"], "party_simplified", "candidatevotes",
        {p: f"_pw_{name}" for p, name in PARTIES.items()}, agg="sum", missing=0,
        extra=[F.max("totalvotes").alias("total_votes")],
    )
    return wide.select(
        "year", "state", "total_votes",
        *[safe_divide(f"_pw_{name}", "total_votes").alias(name) for name in PARTIES.values()],
    )


def top_two_lines(latest: DataFrame) -> DataFrame:
    """The candidate lines ranked below 3 by vote share in each state and year."""
    shares = _with_share(latest).select("year", "state", "candidate", "party_simplified", "share")
    ranked = top_by_average_rank(shares, ["year", "state"], "share", 2)
    return ranked.select("year", "state", "candidate", "party_simplified", "share", "rank")


def party_margin(latest: DataFrame, by: list[str], first: str = "DEMOCRAT", second: str = "REPUBLICAN") -> DataFrame:
    """Share of ``first`` minus share of ``second`` in each group of lines.

    Only the two parties' lines are ranked; lines ranked below 3 are kept and
    the margin is NULL unless each party has exactly one kept line.
    """
    two = _with_share(latest.filter(F.col("party_simplified").isin(first, second)))
    kept = top_by_average_rank(two, by, "share", 2)
    return kept.groupBy(*by).agg(labelled_difference("party_simplified", "share", first, second).alias("state_prev_margin"))


def prior_state_margin(latest: DataFrame) -> DataFrame:
    """Each state's party margin, filed under the next election."""
    return party_margin(latest, ["year", "state"]).select(
        (F.col("year") + F.lit(STEP)).cast("int").alias("next_election"), "state", "state_prev_margin"
    )


def release_changes(returns: DataFrame) -> DataFrame:
    """Each state's party margin before and after every release that corrected its returns.

    A line's row counts from its own release until the next one that has the line.  It is repeated for
    the state's releases in between, so all margins come from one ranking; only the two parties' lines
    take part.
    """
    lowered = returns.withColumn("state", lower_keys("state"))
    releases = lowered.select("year", "state", F.col("version").alias("release")).distinct()
    parties = lowered.filter(F.col("party_simplified").isin("DEMOCRAT", "REPUBLICAN"))
    rest = [c for c in returns.columns if c not in {*LINE, "version"}]
    rows = parties.groupBy(*LINE, "version").agg(F.max(F.struct(*rest)).alias("_pw_row")).select(
        *LINE, "version", "_pw_row.candidatevotes", "_pw_row.totalvotes"
    )
    spans = rows.withColumn("_pw_until", F.lead("version").over(Window.partitionBy(*LINE).orderBy("version")))
    standing = spans.join(releases, ["year", "state"]).filter(
        (F.col("release") >= F.col("version")) & (F.col("_pw_until").isNull() | (F.col("release") < F.col("_pw_until")))
    )
    margins = party_margin(standing, ["year", "state", "release"])
    in_order = Window.partitionBy("year", "state").orderBy("release")
    changes = releases.join(margins, ["year", "state", "release"], "left").withColumns(
        {"_pw_place": F.row_number().over(in_order), "margin_before": F.lag("state_prev_margin").over(in_order)}
    )
    return changes.filter(F.col("_pw_place") > 1).select(
        F.col("release").alias("version"), "year", "state", "margin_before", F.col("state_prev_margin").alias("margin_after")
    )


def national_vote_margin(returns: DataFrame) -> DataFrame:
    """Democratic minus Republican votes of each year, in percent of all votes.

    Every row of a line's newest release counts.  Votes are first summed by line and release, so no
    state's lines meet in one task.
    """
    def votes(party: str) -> Column:
        return F.sum(F.when(F.col("party_simplified") == party, F.col("candidatevotes")).otherwise(0))

    releases = returns.distinct().groupBy(*LINE, "version").agg(
        (votes("DEMOCRAT") - votes("REPUBLICAN")).alias("lead"), F.max("totalvotes").alias("total")
    )
    newest = releases.groupBy(*LINE).agg(F.max(F.struct("version", "lead", "total")).alias("_pw_row"))
    states = newest.groupBy("year", lower_keys("state").alias("state")).agg(
        F.sum("_pw_row.lead").alias("lead"), F.max("_pw_row.total").alias("total")
    )
    years = states.groupBy("year").agg(F.sum("lead").alias("lead"), F.sum("total").alias("total"))
    return years.select("year", (F.lit(100.0) * safe_divide("lead", "total")).alias("vote_margin"))


# --- polls --------------------------------------------------------------------


def classify_nominees(polls: DataFrame, rules: DataFrame) -> DataFrame:
    """Party label of every poll line by the first matching rule."""
    return classify_rules(polls, "nominee", rules, "label").select("entry_id", "nominee", "label")


def national_poll_margin(
    polls: DataFrame, rules: DataFrame, always: str = "RCP", early: str = "Gallup", early_before: int = 2007
) -> DataFrame:
    """D minus R final estimate per (year, poll) for the retained pollsters."""
    return poll_margins(polls.filter((F.col("poll") == always) | ((F.col("poll") == early) & (F.col("year") < early_before))), rules)


def poll_margins(polls: DataFrame, rules: DataFrame) -> DataFrame:
    """D minus R final estimate per (year, poll)."""
    return classify_rules(polls, "nominee", rules, "label").groupBy("year", "poll").agg(
        labelled_difference("label", "final_estimate", "D", "R").alias("nat_poll_margin")
    )


def pollster_accuracy(polls: DataFrame, rules: DataFrame, returns: DataFrame) -> DataFrame:
    """How far each pollster's final margins lay from the votes, over the elections that have both."""
    both = poll_margins(polls, rules).join(national_vote_margin(returns), "year").dropna(subset=["nat_poll_margin", "vote_margin"])
    error = F.col("nat_poll_margin") - F.col("vote_margin")
    opposite = F.signum("nat_poll_margin") * F.signum("vote_margin") < 0
    return both.groupBy("poll").agg(
        F.count(F.lit(1)).alias("elections"), F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mean_abs_error"), F.count_if(opposite).alias("missed"),
    )


# --- turnout ------------------------------------------------------------------

HISTORY_NUMBERS = [
    "voting_eligible_population_vep", "voting_age_population_vap", "percent_non_citizen",
    "prison", "probation", "parole", "total_ineligible_felon",
]


def clean_turnout_numbers(history: DataFrame) -> DataFrame:
    """Typed historical turnout: number text read as numbers, totals removed."""
    h = history.filter(F.col("state") != NATIONAL)
    return h.select(
        lower_keys("state").alias("state"),
        clean_numeric("year").try_cast("int").alias("year"),
        *[clean_numeric(c).alias(c) for c in HISTORY_NUMBERS],
    )


def harmonized_turnout(history: DataFrame, latest: DataFrame, latest_year: int = LATEST_YEAR) -> DataFrame:
    """Eligible and grossed-up voting-age population from both turnout feeds."""
    typed = clean_turnout_numbers(history)
    old = typed.select(
        "state", "year", F.col("voting_eligible_population_vep").alias("vep"),
        gross_up("voting_age_population_vap", "percent_non_citizen").alias("total_potential_workers"),
    )
    new = latest.filter(F.col("state") != NATIONAL).select(
        lower_keys("state").alias("state"),
        F.lit(latest_year).cast("int").alias("year"),
        F.col("vep").cast("double").alias("vep"),
        gross_up("vap", clean_numeric("noncitizen_pct")).alias("total_potential_workers"),
    )
    return union_by_name(old, new)


# --- district economic accounts -------------------------------------------------

PATCH_KEYS = ["district_name", "year", "linecode_description"]


def _patched_items(accounts: DataFrame, patches: DataFrame, items: list[str]) -> DataFrame:
    rows = accounts.filter(F.col("linecode_description").isin(items)).distinct()
    return patch_values(rows, patches, PATCH_KEYS, "data")


def _name_states(df: DataFrame, codes: DataFrame) -> DataFrame:
    named = code_lookup(df, "state", codes)
    return named.withColumn("state", lower_keys("state"))


def patched_employment(employment: DataFrame, patches: DataFrame, codes: DataFrame, item: str = "Total employment") -> DataFrame:
    """Patched district employment summed to state and year."""
    rows = _patched_items(employment, patches, [item])
    sums = rows.groupBy("state", "year").agg(strict_sum("data").alias("total_employment"))
    return _name_states(sums, codes).select("state", "year", "total_employment")


def income_per_capita(
    income: DataFrame, patches: DataFrame, codes: DataFrame,
    income_item: str = "Personal income", population_item: str = "Population (persons)",
) -> DataFrame:
    """State income per person: a ratio of sums of patched district lines."""
    rows = _patched_items(income, patches, [income_item, population_item])
    sums = rows.groupBy("state", "year").agg(
        cell_sum("linecode_description", "data", income_item).alias("_pw_income"),
        cell_sum("linecode_description", "data", population_item).alias("_pw_people"),
    )
    ratio = sums.select("state", "year", safe_divide("_pw_income", "_pw_people").alias("personal_income_capita"))
    return _name_states(ratio, codes).select("state", "year", "personal_income_capita")


# --- district population counts -------------------------------------------------


def _shares(counts: DataFrame, codes: DataFrame, parts: list[str]) -> DataFrame:
    values = ["total_population", *parts]
    sums = group_sum(counts.distinct(), ["state", "year"], values)
    shares = composition_shares(sums, "total_population", parts, ["state", "year"])
    return _name_states(shares, codes).select("state", "year", *parts)


def age_sex_shares(age_sex: DataFrame, codes: DataFrame) -> DataFrame:
    """Age-band and sex shares of state population per year."""
    return _shares(age_sex, codes, AGE_SEX_SHARES)


def race_shares(race: DataFrame, codes: DataFrame, first_year: int = 2000) -> DataFrame:
    """Race and Hispanic-origin shares of state population per year."""
    return _shares(race.filter(F.col("year") >= first_year), codes, RACE_SHARES)


def state_population_counts(tables: dict[str, DataFrame], codes: DataFrame) -> DataFrame:
    """District counts summed to state and year, one row per source table and numeric column.

    Every numeric column but the district id is a measure, so a new one needs no change here.
    """
    counts = []
    for source, table in tables.items():
        sums = group_sum_numeric(table.distinct().drop("ibrc_geo_id"), ["state", "year"])
        measures = [c for c in sums.columns if c not in {"state", "year"}]
        long = sums.select("state", "year", *[F.col(c).cast("long").alias(c) for c in measures]).unpivot(["state", "year"], measures, "measure", "people")
        counts.append(_name_states(long, codes).select(F.lit(source).alias("source"), "state", "year", "measure", "people"))
    return union_many(counts)


# --- trends -----------------------------------------------------------------------

BACK_TARGETS = (2000,)
FORWARD_TARGETS = (2020, 2024)


def employment_trend(employment: DataFrame) -> DataFrame:
    """State employment extended by linear trend to 2000, 2020 and 2024."""
    return trend_extrapolate(employment, "state", "year", ["total_employment"], BACK_TARGETS, FORWARD_TARGETS)


def income_trend(per_capita: DataFrame) -> DataFrame:
    """State income per person extended by linear trend to 2000, 2020 and 2024."""
    return trend_extrapolate(per_capita, "state", "year", ["personal_income_capita"], BACK_TARGETS, FORWARD_TARGETS)


def age_sex_trend(shares: DataFrame) -> DataFrame:
    """Age and sex shares extended forward, each share on its own line."""
    cols = [c for c in AGE_SEX_SHARES if c not in OVERLAPPING_BANDS]
    return trend_extrapolate(shares.select("state", "year", *cols), "state", "year", cols, (), FORWARD_TARGETS)


def race_trend(shares: DataFrame) -> DataFrame:
    """Race shares extended forward, each share on its own line."""
    return trend_extrapolate(shares, "state", "year", RACE_SHARES, (), FORWARD_TARGETS)


def _sum_or_null(cols: list[str]):
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def share_sum_check(age_sex: DataFrame, race: DataFrame) -> DataFrame:
    """Sums of each complete set of extrapolated shares; all should be 1."""
    both = join_null_safe(age_sex, race, ["state", "year"], "full")
    return both.select(
        "state", "year",
        _sum_or_null(["population_0_4", "population_5_17", "population_18_24", "population_25_44", "population_45_64", "population_65"]).alias("age_sum"),
        _sum_or_null(["male_population", "female_population"]).alias("sex_sum"),
        _sum_or_null(RACE_SHARES[:7]).alias("race_sum"),
        _sum_or_null(["not_hispanic", "hispanic"]).alias("origin_sum"),
    )


# --- the panel --------------------------------------------------------------------


def panel_spine(returns: DataFrame, latest_turnout: DataFrame, latest_year: int = LATEST_YEAR) -> DataFrame:
    """(year, state, total_votes) of every election, plus the newest election."""
    past = returns.select("year", lower_keys("state").alias("state"), F.col("totalvotes").alias("total_votes")).distinct()
    newest = latest_turnout.filter(F.col("state") != NATIONAL).select(
        F.lit(latest_year).cast("int").alias("year"), lower_keys("state").alias("state"),
        F.col("total_ballots_counted").cast("long").alias("total_votes"),
    )
    return union_by_name(past, newest)


def joined_panel(
    spine: DataFrame,
    poll_margin: DataFrame,
    prior_margin: DataFrame,
    turnout: DataFrame,
    income: DataFrame,
    age_sex: DataFrame,
    race: DataFrame,
    first_year: int = 2000,
) -> DataFrame:
    """The spine with every measure left-joined, from ``first_year`` on.

    The year filter comes after the trends and the prior-period join were
    computed from all periods; Catalyst pushes it into the spine only.
    """
    p = join_null_safe(spine, poll_margin.select("year", "nat_poll_margin"), ["year"])
    p = join_null_safe(p, prior_margin, {"state": "state", "year": "next_election"})
    p = join_null_safe(p, turnout, ["state", "year"])
    p = join_null_safe(p, income, ["state", "year"])
    p = join_null_safe(p, age_sex, ["state", "year"])
    p = join_null_safe(p, race, ["state", "year"])
    p = p.withColumn("turnout_percentage", safe_divide("total_votes", "vep"))
    return p.filter(F.col("year") >= first_year).select(*PANEL_COLUMNS)


def complete_rows(joined: DataFrame) -> DataFrame:
    """Rows with no missing value in any panel column."""
    return drop_incomplete(joined, PANEL_COLUMNS)


def panel_coverage(joined: DataFrame) -> DataFrame:
    """Per state: spine rows, rows that survive the completeness filter."""
    complete = F.lit(True)
    for c in PANEL_COLUMNS:
        complete = complete & F.col(c).isNotNull() & (~F.isnan(F.col(c)) if dict(joined.dtypes)[c] == "double" else F.lit(True))
    counts = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("spine_rows"), F.count(F.when(complete, F.lit(1))).alias("kept_rows")
    )
    return counts.withColumn("dropped", F.col("kept_rows") == 0)


def panel_gaps(joined: DataFrame) -> DataFrame:
    """Each row that the completeness filter drops, with the names of its missing measures."""
    doubles = {name for name, kind in joined.dtypes if kind == "double"}
    absent = [F.when(F.col(c).isNull() | (F.isnan(c) if c in doubles else F.lit(False)), F.lit(c)) for c in PANEL_COLUMNS]
    gaps = joined.select("year", "state", "total_votes", F.array_compact(F.array(*absent)).alias("missing"))
    return gaps.filter(F.size("missing") > 0)


def absent_figures(income: DataFrame, patches: DataFrame, age_sex: DataFrame, race: DataFrame, codes: DataFrame) -> DataFrame:
    """Every missing district figure once, with the panel measure that is made from it."""
    lines = _patched_items(income, patches, ["Personal income", "Population (persons)"]).filter(F.col("data").isNull())
    figures = [lines.select(
        F.lit("income").alias("source"), F.col("district_name").alias("district"), "state", "year",
        F.col("linecode_description").alias("item"), F.lit("personal_income_capita").alias("measure"),
    )]
    for source, counts, shares in (("age_sex", age_sex, AGE_SEX_SHARES), ("race", race, RACE_SHARES)):
        names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in shares if c in PANEL_COLUMNS]))
        items = counts.select(F.lit(source).alias("source"), F.col("ibrc_geo_id").cast("string").alias("district"), "state", "year", F.explode(names).alias("item"))
        figures.append(items.withColumn("measure", F.col("item")))
    return _name_states(union_many(figures).distinct(), codes)


def missing_figures(gaps: DataFrame, figures: DataFrame) -> DataFrame:
    """The missing district figures behind lost panel rows, and whether such figures alone would bring a row back.

    Both sides are reduced to states, years and measures before they meet, so a state with very many
    missing figures is joined only once, with a small table.
    """
    fillable = figures.groupBy("state", "year").agg(F.collect_set("measure").alias("fillable"))
    lost = gaps.select("state", "year", "missing").distinct().join(fillable, ["state", "year"])
    enough = F.size(F.array_except("missing", "fillable")) == 0
    measures = lost.select("state", "year", F.explode("missing").alias("measure"), enough.alias("enough"))
    wanted = measures.groupBy("state", "year", "measure").agg(F.bool_or("enough").alias("enough"))
    return figures.join(wanted, ["state", "year", "measure"]).select("source", "district", "state", "year", "item", "enough")


def employment_rate_panel(panel: DataFrame, employment: DataFrame) -> DataFrame:
    """The panel with total employment per potential worker; rows without that rate are dropped."""
    joined = join_null_safe(panel, employment.select("state", "year", "total_employment"), ["state", "year"])
    rated = joined.withColumn("employment_percentage", safe_divide("total_employment", "total_potential_workers"))
    kept = [c for c in PANEL_COLUMNS if c != "total_potential_workers"]
    return rated.select(*kept, "employment_percentage").dropna(subset=["employment_percentage"])


def averaged_poll_margin(averages: DataFrame) -> DataFrame:
    """National poll margin of each year from the final averages over all pollsters."""
    return averages.select("year", (F.col("democrat") - F.col("republican")).alias("nat_poll_margin"))


def with_regions(frame: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows whose state belongs to a region in that year, with the ``region`` as last column."""
    known = regions.where(F.col("region").isNotNull()).select("year", lower_keys("state").alias("state"), "region").distinct()
    return frame.join(known, ["year", "state"]).select(*frame.columns, "region")


def model_frame(panel: DataFrame, labels: tuple[str, ...] = ()) -> DataFrame:
    """Modelling frame: identifiers and one share of each summing set dropped,
    margins made absolute on a 0-1 scale.  Identifiers named in ``labels`` stay."""
    dropped = {
        "state", "total_votes", "vep", "total_potential_workers", "population_65",
        "female_population", "not_hispanic", "two_or_more_races",
    }.difference(labels)
    cols = []
    for c in panel.columns:
        if c in dropped:
            continue
        if c == "nat_poll_margin":
            cols.append((F.abs(F.col(c)) / 100.0).alias(c))
        elif c == "state_prev_margin":
            cols.append(F.abs(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return panel.select(*cols)
