"""Reference SQL (DuckDB dialect) for the panel-building jobs.

Each constant states, as plain SQL over the source tables registered as
views under their own names, what one job of ``plans.election`` returns.
The test suite runs both and compares them; the SQL is a specification,
written for clarity rather than scale.
"""

from __future__ import annotations

# Newest release of each candidate line (NULL equal to NULL in the key).
_LATEST = """
latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY year, state, candidate, party_detailed, party_simplified, writein
      ORDER BY version DESC, state_po DESC NULLS LAST, state_fips DESC NULLS LAST,
               office DESC NULLS LAST, candidatevotes DESC NULLS LAST,
               totalvotes DESC NULLS LAST, notes DESC NULLS LAST) AS _rn
    FROM (SELECT DISTINCT * FROM vote_returns)) WHERE _rn = 1)"""

LATEST_RETURNS = f"""WITH {_LATEST}
SELECT year, state, state_po, state_fips, office, candidate, party_detailed, writein,
       candidatevotes, totalvotes, version, notes, party_simplified FROM latest"""

_PARTY_CELL = """CASE WHEN max(totalvotes) = 0 THEN NULL
  WHEN count(*) FILTER (WHERE party_simplified = '{p}') = 0 THEN 0.0
  WHEN count(candidatevotes) FILTER (WHERE party_simplified = '{p}')
       < count(*) FILTER (WHERE party_simplified = '{p}') THEN NULL
  ELSE CAST(sum(candidatevotes) FILTER (WHERE party_simplified = '{p}') AS DOUBLE) / max(totalvotes) END"""

PARTY_SHARE_PIVOT = f"""WITH {_LATEST}
SELECT year, lower(state) AS state, max(totalvotes) AS total_votes,
  {_PARTY_CELL.format(p='DEMOCRAT')} AS democrat,
  {_PARTY_CELL.format(p='REPUBLICAN')} AS republican,
  {_PARTY_CELL.format(p='LIBERTARIAN')} AS libertarian,
  {_PARTY_CELL.format(p='OTHER')} AS other
FROM latest GROUP BY year, lower(state)"""

_SHARES = """
shares AS (
  SELECT year, lower(state) AS state, candidate, party_simplified,
         CASE WHEN totalvotes = 0 THEN NULL ELSE CAST(candidatevotes AS DOUBLE) / totalvotes END AS share
  FROM latest {where}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year, state ORDER BY share DESC NULLS LAST)
            + (count(*) OVER (PARTITION BY year, state, share) - 1) / 2.0 AS rank
  FROM shares)"""

TOP_TWO_LINES = f"""WITH {_LATEST}, {_SHARES.format(where='')}
SELECT year, state, candidate, party_simplified, share, CAST(rank AS DOUBLE) AS rank
FROM ranked WHERE rank < 3"""

PRIOR_STATE_MARGIN = f"""WITH {_LATEST},
{_SHARES.format(where="WHERE party_simplified IN ('DEMOCRAT', 'REPUBLICAN')")}
SELECT CAST(year + 4 AS INTEGER) AS next_election, state,
  CASE WHEN count(*) FILTER (WHERE party_simplified = 'DEMOCRAT') = 1
        AND count(*) FILTER (WHERE party_simplified = 'REPUBLICAN') = 1
       THEN max(share) FILTER (WHERE party_simplified = 'DEMOCRAT')
          - max(share) FILTER (WHERE party_simplified = 'REPUBLICAN') END AS state_prev_margin
FROM ranked WHERE rank < 3 GROUP BY year, state"""

RELEASE_CHANGES = """
WITH rows AS (SELECT DISTINCT * REPLACE (lower(state) AS state) FROM vote_returns),
releases AS (SELECT DISTINCT version AS release, year, state FROM rows),
known AS (
  SELECT r.*, l.release FROM rows r JOIN releases l ON l.year = r.year AND l.state = r.state AND r.version <= l.release
  QUALIFY row_number() OVER (
    PARTITION BY l.release, r.year, r.state, candidate, party_detailed, party_simplified, writein
    ORDER BY version DESC, state_po DESC, state_fips DESC, office DESC, candidatevotes DESC NULLS LAST, totalvotes DESC, notes DESC NULLS LAST) = 1),
shares AS (
  SELECT release, year, state, party_simplified AS party,
         CASE WHEN totalvotes <> 0 THEN CAST(candidatevotes AS DOUBLE) / totalvotes END AS share
  FROM known WHERE party_simplified IN ('DEMOCRAT', 'REPUBLICAN')),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY release, year, state ORDER BY share DESC NULLS LAST)
            + (count(*) OVER (PARTITION BY release, year, state, share) - 1) / 2.0 AS rank
  FROM shares),
margins AS (
  SELECT release, year, state,
    CASE WHEN count(*) FILTER (WHERE party = 'DEMOCRAT') = 1 AND count(*) FILTER (WHERE party = 'REPUBLICAN') = 1
         THEN max(share) FILTER (WHERE party = 'DEMOCRAT') - max(share) FILTER (WHERE party = 'REPUBLICAN') END AS margin
  FROM ranked WHERE rank < 3 GROUP BY release, year, state)
SELECT a.release AS version, a.year, a.state, before.margin AS margin_before, after.margin AS margin_after
FROM (SELECT x.release, x.year, x.state, max(y.release) AS previous
      FROM releases x JOIN releases y ON y.year = x.year AND y.state = x.state AND y.release < x.release
      GROUP BY x.release, x.year, x.state) a
LEFT JOIN margins before ON before.release = a.previous AND before.year = a.year AND before.state = a.state
LEFT JOIN margins after ON after.release = a.release AND after.year = a.year AND after.state = a.state"""

_LABELS = """
first_rule AS (
  SELECT p.entry_id, min(r.priority) AS priority
  FROM polls p JOIN party_rules r
    ON (r.kind = 'exact' AND p.nominee = r.pattern)
    OR (r.kind = 'regex' AND regexp_matches(p.nominee, r.pattern))
  GROUP BY p.entry_id),
labelled AS (
  SELECT p.*, coalesce(r.label, 'Other') AS label
  FROM polls p LEFT JOIN first_rule f USING (entry_id)
  LEFT JOIN party_rules r ON r.priority = f.priority)"""

CLASSIFY_NOMINEES = f"""WITH {_LABELS}
SELECT entry_id, nominee, label FROM labelled"""

_POLL_MARGIN = """
poll_margin AS (
  SELECT year, poll,
    CASE WHEN count(*) FILTER (WHERE label = 'D') = 1 AND count(*) FILTER (WHERE label = 'R') = 1
         THEN max(final_estimate) FILTER (WHERE label = 'D') - max(final_estimate) FILTER (WHERE label = 'R')
    END AS nat_poll_margin
  FROM labelled WHERE poll = 'RCP' OR (poll = 'Gallup' AND year < 2007)
  GROUP BY year, poll)"""

NATIONAL_POLL_MARGIN = f"""WITH {_LABELS}, {_POLL_MARGIN}
SELECT year, poll, nat_poll_margin FROM poll_margin"""

POLLSTER_ACCURACY = f"""WITH {_LABELS},
poll_sides AS (
  SELECT year, poll,
    CASE WHEN count(*) FILTER (WHERE label = 'D') = 1 AND count(*) FILTER (WHERE label = 'R') = 1
         THEN max(final_estimate) FILTER (WHERE label = 'D') - max(final_estimate) FILTER (WHERE label = 'R') END AS polled
  FROM labelled GROUP BY year, poll),
newest AS (
  SELECT * FROM (SELECT DISTINCT * FROM vote_returns)
  QUALIFY version = max(version) OVER (PARTITION BY year, state, candidate, party_detailed, party_simplified, writein)),
states AS (
  SELECT year, lower(state) AS state, max(totalvotes) AS total,
    coalesce(sum(candidatevotes) FILTER (WHERE party_simplified = 'DEMOCRAT'), 0)
      - coalesce(sum(candidatevotes) FILTER (WHERE party_simplified = 'REPUBLICAN'), 0) AS lead
  FROM newest GROUP BY year, lower(state)),
votes AS (SELECT year, 100.0 * sum(lead) / nullif(sum(total), 0) AS actual FROM states GROUP BY year)
SELECT poll, count(*) AS elections, avg(polled - actual) AS bias, avg(abs(polled - actual)) AS mean_abs_error,
       count(*) FILTER (WHERE sign(polled) * sign(actual) < 0) AS missed
FROM poll_sides JOIN votes USING (year) WHERE polled IS NOT NULL AND actual IS NOT NULL GROUP BY poll"""


def _num(c: str) -> str:
    return f"TRY_CAST(regexp_replace({c}, '[,%]', '', 'g') AS DOUBLE)"


CLEAN_TURNOUT_NUMBERS = f"""
SELECT lower(state) AS state, CAST({_num('year')} AS INTEGER) AS year,
  {_num('voting_eligible_population_vep')} AS voting_eligible_population_vep,
  {_num('voting_age_population_vap')} AS voting_age_population_vap,
  {_num('percent_non_citizen')} AS percent_non_citizen,
  {_num('prison')} AS prison, {_num('probation')} AS probation, {_num('parole')} AS parole,
  {_num('total_ineligible_felon')} AS total_ineligible_felon
FROM turnout_history WHERE state <> 'United States'"""

_TURNOUT = f"""
turnout AS (
  SELECT lower(state) AS state, CAST({_num('year')} AS INTEGER) AS year,
    {_num('voting_eligible_population_vep')} AS vep,
    CASE WHEN 0.01 * (100 - {_num('percent_non_citizen')}) = 0 THEN NULL
         ELSE {_num('voting_age_population_vap')} / (0.01 * (100 - {_num('percent_non_citizen')})) END
      AS total_potential_workers
  FROM turnout_history WHERE state <> 'United States'
  UNION ALL
  SELECT lower(state), 2024, CAST(vep AS DOUBLE),
    CASE WHEN 0.01 * (100 - {_num('noncitizen_pct')}) = 0 THEN NULL
         ELSE vap / (0.01 * (100 - {_num('noncitizen_pct')})) END
  FROM turnout_latest WHERE state <> 'United States')"""

HARMONIZED_TURNOUT = f"""WITH {_TURNOUT}
SELECT state, year, vep, total_potential_workers FROM turnout"""

_PATCHED = """
{name} AS (
  SELECT a.state, a.year, a.linecode_description,
         CASE WHEN p.hit THEN p.value ELSE a.data END AS data
  FROM (SELECT DISTINCT * FROM {table} WHERE linecode_description IN ({items})) a
  LEFT JOIN (SELECT DISTINCT district_name, year, linecode_description, value, TRUE AS hit FROM patches) p
    ON p.district_name = a.district_name AND p.year = a.year
   AND p.linecode_description = a.linecode_description)"""

_EMPLOYMENT = (
    _PATCHED.format(name="emp_rows", table="employment", items="'Total employment'")
    + """,
employment_sums AS (
  SELECT lower(c.name) AS state, s.year, s.total_employment FROM (
    SELECT state, year, CASE WHEN count(data) = count(*) THEN sum(data) END AS total_employment
    FROM emp_rows GROUP BY state, year) s
  LEFT JOIN state_codes c ON c.code = s.state)"""
)

PATCHED_EMPLOYMENT = f"""WITH {_EMPLOYMENT}
SELECT state, year, total_employment FROM employment_sums"""

_INCOME = (
    _PATCHED.format(name="inc_rows", table="income", items="'Personal income', 'Population (persons)'")
    + """,
income_sums AS (
  SELECT lower(c.name) AS state, s.year,
    CASE WHEN s.people = 0 THEN NULL ELSE s.income / s.people END AS personal_income_capita
  FROM (
    SELECT state, year,
      CASE WHEN count(*) FILTER (WHERE linecode_description = 'Personal income') = 0 THEN NULL
           WHEN count(data) FILTER (WHERE linecode_description = 'Personal income')
              < count(*) FILTER (WHERE linecode_description = 'Personal income') THEN NULL
           ELSE sum(data) FILTER (WHERE linecode_description = 'Personal income') END AS income,
      CASE WHEN count(*) FILTER (WHERE linecode_description = 'Population (persons)') = 0 THEN NULL
           WHEN count(data) FILTER (WHERE linecode_description = 'Population (persons)')
              < count(*) FILTER (WHERE linecode_description = 'Population (persons)') THEN NULL
           ELSE sum(data) FILTER (WHERE linecode_description = 'Population (persons)') END AS people
    FROM inc_rows GROUP BY state, year) s
  LEFT JOIN state_codes c ON c.code = s.state)"""
)

INCOME_PER_CAPITA = f"""WITH {_INCOME}
SELECT state, year, personal_income_capita FROM income_sums"""

AGE_SEX_COLUMNS = [
    "population_0_4", "population_5_17", "population_18_24", "population_25_44",
    "population_45_64", "population_65", "population_under_18", "population_18_54",
    "population_55", "male_population", "female_population",
]
RACE_COLUMNS = [
    "white_alone", "black_alone", "native_alone", "asian_alone", "pacific_alone",
    "other_race_alone", "two_or_more_races", "not_hispanic", "hispanic",
]


def _strict_sum(c: str) -> str:
    return f"CASE WHEN count({c}) = count(*) THEN sum({c}) END"


def _share_cte(name: str, table: str, cols: list[str], where: str = "") -> str:
    sums = ",\n    ".join(f"{_strict_sum(c)} AS {c}" for c in ["total_population", *cols])
    ratios = ",\n  ".join(
        f"CASE WHEN s.total_population = 0 THEN NULL ELSE CAST(s.{c} AS DOUBLE) / s.total_population END AS {c}"
        for c in cols
    )
    return f"""
{name} AS (
  SELECT lower(c.name) AS state, s.year,
  {ratios}
  FROM (SELECT state, year,
    {sums}
    FROM (SELECT DISTINCT * FROM {table}) {where} GROUP BY state, year) s
  LEFT JOIN state_codes c ON c.code = s.state)"""


_AGE_SEX = _share_cte("age_sex_s", "age_sex", AGE_SEX_COLUMNS)
_RACE = _share_cte("race_s", "race", RACE_COLUMNS, "WHERE year > 1999")

AGE_SEX_SHARES = f"""WITH {_AGE_SEX}
SELECT state, year, {', '.join(AGE_SEX_COLUMNS)} FROM age_sex_s"""

RACE_SHARES = f"""WITH {_RACE}
SELECT state, year, {', '.join(RACE_COLUMNS)} FROM race_s"""


def _trend_cte(name: str, source: str, cols: list[str], back: bool) -> str:
    """Per-state lines through the first and last five rows, appended."""
    ties = ", ".join(f"{c} NULLS LAST" for c in cols)
    fits = []
    for c in cols:
        fits.append(f"regr_slope({c}, year) FILTER (WHERE _down <= 5) AS {c}_bt")
        fits.append(f"regr_intercept({c}, year) FILTER (WHERE _down <= 5) AS {c}_at")
        if back:
            fits.append(f"regr_slope({c}, year) FILTER (WHERE _up <= 5) AS {c}_bh")
            fits.append(f"regr_intercept({c}, year) FILTER (WHERE _up <= 5) AS {c}_ah")
    preds = []
    targets = ([(2000, "h")] if back else []) + [(2020, "t"), (2024, "t")]
    for t, end in targets:
        values = ", ".join(f"{c}_a{end} + {c}_b{end} * {t} AS {c}" for c in cols)
        preds.append(f"SELECT state, {t} AS year, {values} FROM {name}_lines")
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY year, {ties}) AS _up,
            row_number() OVER (PARTITION BY state ORDER BY year DESC, {ties}) AS _down
  FROM {source}),
{name}_lines AS (SELECT state, {', '.join(fits)} FROM {name}_ranked GROUP BY state),
{name}_pred AS ({' UNION ALL '.join(preds)}),
{name} AS (
  SELECT state, year, {', '.join(cols)} FROM {source}
  UNION ALL
  SELECT p.state, CAST(p.year AS INTEGER), {', '.join('p.' + c for c in cols)} FROM {name}_pred p
  WHERE NOT EXISTS (SELECT 1 FROM {source} s WHERE s.state IS NOT DISTINCT FROM p.state AND s.year = p.year))"""


AGE_SEX_TREND_COLUMNS = [c for c in AGE_SEX_COLUMNS if c not in ("population_under_18", "population_18_54", "population_55")]

_EMPLOYMENT_TREND = _EMPLOYMENT + "," + _trend_cte("employment_t", "employment_sums", ["total_employment"], True)
_INCOME_TREND = _INCOME + "," + _trend_cte("income_t", "income_sums", ["personal_income_capita"], True)
_AGE_SEX_TREND = _AGE_SEX + "," + _trend_cte("age_sex_t", "age_sex_s", AGE_SEX_TREND_COLUMNS, False)
_RACE_TREND = _RACE + "," + _trend_cte("race_t", "race_s", RACE_COLUMNS, False)

EMPLOYMENT_TREND = f"WITH {_EMPLOYMENT_TREND}\nSELECT state, year, total_employment FROM employment_t"
INCOME_TREND = f"WITH {_INCOME_TREND}\nSELECT state, year, personal_income_capita FROM income_t"
AGE_SEX_TREND = f"WITH {_AGE_SEX_TREND}\nSELECT state, year, {', '.join(AGE_SEX_TREND_COLUMNS)} FROM age_sex_t"
RACE_TREND = f"WITH {_RACE_TREND}\nSELECT state, year, {', '.join(RACE_COLUMNS)} FROM race_t"

SHARE_SUM_CHECK = f"""WITH {_AGE_SEX_TREND}, {_RACE_TREND}
SELECT coalesce(a.state, r.state) AS state, coalesce(a.year, r.year) AS year,
  a.population_0_4 + a.population_5_17 + a.population_18_24 + a.population_25_44
    + a.population_45_64 + a.population_65 AS age_sum,
  a.male_population + a.female_population AS sex_sum,
  r.white_alone + r.black_alone + r.native_alone + r.asian_alone + r.pacific_alone
    + r.other_race_alone + r.two_or_more_races AS race_sum,
  r.not_hispanic + r.hispanic AS origin_sum
FROM age_sex_t a FULL OUTER JOIN race_t r
  ON a.state IS NOT DISTINCT FROM r.state AND a.year = r.year"""

PANEL_COLUMNS = [
    "year", "state", "total_votes", "nat_poll_margin", "state_prev_margin", "vep",
    "total_potential_workers", "personal_income_capita", *AGE_SEX_TREND_COLUMNS, *RACE_COLUMNS,
    "turnout_percentage",
]

_PRIOR = """
prior AS (
  SELECT CAST(year + 4 AS INTEGER) AS next_election, state,
    CASE WHEN count(*) FILTER (WHERE party_simplified = 'DEMOCRAT') = 1
          AND count(*) FILTER (WHERE party_simplified = 'REPUBLICAN') = 1
         THEN max(share) FILTER (WHERE party_simplified = 'DEMOCRAT')
            - max(share) FILTER (WHERE party_simplified = 'REPUBLICAN') END AS state_prev_margin
  FROM ranked WHERE rank < 3 GROUP BY year, state)"""

_AVERAGED_MARGIN = """
poll_margin AS (SELECT year, democrat - republican AS nat_poll_margin FROM poll_averages)"""


def _joined_with(margin: str) -> str:
    """The spine with all measures, its national margins taken from the table ``poll_margin`` that ``margin`` states."""
    return f"""WITH {_LATEST},
{_SHARES.format(where="WHERE party_simplified IN ('DEMOCRAT', 'REPUBLICAN')")}, {_PRIOR},
{margin}, {_TURNOUT}, {_INCOME_TREND}, {_AGE_SEX_TREND}, {_RACE_TREND},
spine AS (
  SELECT DISTINCT year, lower(state) AS state, totalvotes AS total_votes FROM vote_returns
  UNION ALL
  SELECT 2024, lower(state), total_ballots_counted FROM turnout_latest WHERE state <> 'United States'),
joined AS (
  SELECT s.year, s.state, s.total_votes, m.nat_poll_margin, pr.state_prev_margin, t.vep,
    t.total_potential_workers, i.personal_income_capita,
    {', '.join('a.' + c for c in AGE_SEX_TREND_COLUMNS)},
    {', '.join('r.' + c for c in RACE_COLUMNS)},
    CASE WHEN t.vep = 0 THEN NULL ELSE s.total_votes / t.vep END AS turnout_percentage
  FROM spine s
  LEFT JOIN poll_margin m ON m.year IS NOT DISTINCT FROM s.year
  LEFT JOIN prior pr ON pr.state IS NOT DISTINCT FROM s.state AND pr.next_election IS NOT DISTINCT FROM s.year
  LEFT JOIN turnout t ON t.state IS NOT DISTINCT FROM s.state AND t.year IS NOT DISTINCT FROM s.year
  LEFT JOIN income_t i ON i.state IS NOT DISTINCT FROM s.state AND i.year IS NOT DISTINCT FROM s.year
  LEFT JOIN age_sex_t a ON a.state IS NOT DISTINCT FROM s.state AND a.year IS NOT DISTINCT FROM s.year
  LEFT JOIN race_t r ON r.state IS NOT DISTINCT FROM s.state AND r.year IS NOT DISTINCT FROM s.year
  WHERE s.year > 1999)"""


_JOINED = _joined_with(f"{_LABELS}, {_POLL_MARGIN}")

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" if c not in ("year", "state", "total_votes") else f"{c} IS NOT NULL" for c in PANEL_COLUMNS)

ASSEMBLE_PANEL = f"""{_JOINED}
SELECT {', '.join(PANEL_COLUMNS)} FROM joined WHERE {_COMPLETE}"""

PANEL_COVERAGE = f"""{_JOINED}
SELECT state, count(*) AS spine_rows, count(*) FILTER (WHERE {_COMPLETE}) AS kept_rows,
       count(*) FILTER (WHERE {_COMPLETE}) = 0 AS dropped
FROM joined GROUP BY state"""

_ABSENT = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in PANEL_COLUMNS)

PANEL_GAPS = f"""{_JOINED}
SELECT year, state, total_votes, list_filter([{_ABSENT}], lambda x: x IS NOT NULL) AS missing
FROM joined WHERE NOT ({_COMPLETE})"""

_SHARE_ITEMS = {"age_sex": AGE_SEX_TREND_COLUMNS, "race": RACE_COLUMNS}
_ABSENT_COUNTS = " UNION ".join(
    f"""SELECT '{source}', CAST(ibrc_geo_id AS VARCHAR), state, year, '{c}', '{c}' FROM {source} WHERE {c} IS NULL"""
    for source, columns in _SHARE_ITEMS.items() for c in columns
)

MISSING_FIGURES = f"""{_joined_with(_AVERAGED_MARGIN)},
lost AS (
  SELECT DISTINCT year, state, list_filter([{_ABSENT}], lambda x: x IS NOT NULL) AS missing
  FROM joined WHERE NOT ({_COMPLETE})),
absent AS (
  SELECT 'income' AS source, i.district_name AS district, i.state AS code, i.year, i.linecode_description AS item,
         'personal_income_capita' AS measure
  FROM income i LEFT JOIN patches p USING (district_name, year, linecode_description)
  WHERE i.data IS NULL AND p.value IS NULL AND i.linecode_description IN ('Personal income', 'Population (persons)')
  UNION {_ABSENT_COUNTS}),
figures AS (SELECT a.*, lower(c.name) AS state FROM absent a JOIN state_codes c ON c.code = a.code),
fillable AS (SELECT state, year, list(DISTINCT measure) AS measures FROM figures GROUP BY state, year)
SELECT f.source, f.district, f.state, f.year, f.item, bool_or(list_has_all(b.measures, l.missing)) AS enough
FROM figures f JOIN fillable b ON b.state = f.state AND b.year = f.year
JOIN lost l ON l.state = f.state AND l.year = f.year AND list_contains(l.missing, f.measure)
GROUP BY f.source, f.district, f.state, f.year, f.item"""

EMPLOYMENT_RATE_PANEL = f"""
SELECT {', '.join(f'p.{c}' for c in PANEL_COLUMNS if c != 'total_potential_workers')},
       e.total_employment / p.total_potential_workers AS employment_percentage
FROM ({ASSEMBLE_PANEL}) p JOIN ({EMPLOYMENT_TREND}) e
  ON e.state IS NOT DISTINCT FROM p.state AND e.year IS NOT DISTINCT FROM p.year
WHERE e.total_employment IS NOT NULL AND p.total_potential_workers <> 0"""

_DISTRICT_COUNTS = """
SELECT '{source}' AS source, lower(any_value(c.name)) AS state, u.year, u.measure,
       CAST(CASE WHEN count(u.people) = count(*) THEN sum(u.people) END AS BIGINT) AS people
FROM (SELECT DISTINCT * FROM {source}) UNPIVOT INCLUDE NULLS
     (people FOR measure IN (COLUMNS(* EXCLUDE (ibrc_geo_id, state, year)))) u
LEFT JOIN state_codes c ON c.code = u.state GROUP BY u.state, u.year, u.measure"""

STATE_POPULATION_COUNTS = f"{_DISTRICT_COUNTS.format(source='age_sex')} UNION ALL {_DISTRICT_COUNTS.format(source='race')}"

MODEL_FRAME_COLUMNS = [
    "year", "nat_poll_margin", "state_prev_margin", "personal_income_capita", "population_0_4",
    "population_5_17", "population_18_24", "population_25_44", "population_45_64", "male_population",
    "white_alone", "black_alone", "native_alone", "asian_alone", "pacific_alone", "other_race_alone",
    "hispanic", "turnout_percentage",
]

MODEL_FRAME = f"""{_JOINED}
SELECT year, abs(nat_poll_margin) / 100 AS nat_poll_margin, abs(state_prev_margin) AS state_prev_margin,
  {', '.join(MODEL_FRAME_COLUMNS[3:])}
FROM joined WHERE {_COMPLETE}"""

BY_QUERY = {
    "latest_returns": LATEST_RETURNS,
    "party_share_pivot": PARTY_SHARE_PIVOT,
    "top_two_lines": TOP_TWO_LINES,
    "prior_state_margin": PRIOR_STATE_MARGIN,
    "release_changes": RELEASE_CHANGES,
    "pollster_accuracy": POLLSTER_ACCURACY,
    "classify_nominees": CLASSIFY_NOMINEES,
    "national_poll_margin": NATIONAL_POLL_MARGIN,
    "clean_turnout_numbers": CLEAN_TURNOUT_NUMBERS,
    "harmonized_turnout": HARMONIZED_TURNOUT,
    "patched_employment": PATCHED_EMPLOYMENT,
    "income_per_capita": INCOME_PER_CAPITA,
    "age_sex_shares": AGE_SEX_SHARES,
    "race_shares": RACE_SHARES,
    "employment_trend": EMPLOYMENT_TREND,
    "income_trend": INCOME_TREND,
    "age_sex_trend": AGE_SEX_TREND,
    "race_trend": RACE_TREND,
    "share_sum_check": SHARE_SUM_CHECK,
    "assemble_panel": ASSEMBLE_PANEL,
    "panel_coverage": PANEL_COVERAGE,
    "panel_gaps": PANEL_GAPS,
    "missing_figures": MISSING_FIGURES,
    "employment_rate_panel": EMPLOYMENT_RATE_PANEL,
    "state_population_counts": STATE_POPULATION_COUNTS,
    "model_frame": MODEL_FRAME,
}
