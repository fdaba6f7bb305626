"""Reference SQL (DuckDB dialect) stating what the batch plans return.

Each constant is one complete query over the raw tables registered as views
under their own names. The tests run them in DuckDB and compare with the
Spark plans; they are a second, independent statement of the rules, not a
code path of the library. The shared stages (cleaning, calendar, summaries)
are spelled once as common table expressions and prefixed to each query.
"""

from __future__ import annotations

from metrolens.config import DEFAULT_BANDS, HOUR_COLUMNS, HOURS, PEAK_BAND, SUMMARY_BANDS, SUMMARY_COLUMNS


def _hsum(start: int, end: int) -> str:
    return "(" + " + ".join(f"coalesce(h{h:02d}, 0)" for h in HOURS if start <= h < end) + ")"


_HOURS = ", ".join(HOUR_COLUMNS)
_ALL_HOURS = _hsum(5, 24)
_REPORTED = "(" + " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in HOUR_COLUMNS) + ")"
_HOUR_KEYS = ", ".join(f"{c} DESC NULLS LAST" for c in HOUR_COLUMNS)

CLEAN_CTE = f"""
clean AS (
  SELECT CAST(coalesce(year, year(service_date)) AS INTEGER) AS year, service_date, trim(line) AS line,
         station_id, trim(station_name) AS station_name, direction, {_HOURS}, source_file, loaded_at
  FROM (
    SELECT * REPLACE (trim(direction) AS direction),
           row_number() OVER (PARTITION BY service_date, station_id, trim(direction)
                              ORDER BY loaded_at DESC, source_file DESC, {_ALL_HOURS} DESC,
                                       {_REPORTED} DESC, {_HOUR_KEYS},
                                       station_name DESC, line DESC, year DESC NULLS LAST) AS rn
    FROM ridership_hourly) v
  WHERE rn = 1)"""

CALENDAR_CTE = """
cal AS (
  SELECT service_date,
         CASE max(p) WHEN 3 THEN 'holiday' WHEN 2 THEN 'weekend' ELSE 'weekday' END AS day_type,
         CAST(year(service_date) AS INTEGER) AS year,
         max(p) >= 2 AS is_offday
  FROM (SELECT service_date,
               CASE lower(trim(day_type)) WHEN 'holiday' THEN 3 WHEN 'weekend' THEN 2 WHEN 'weekday' THEN 1 END AS p
        FROM day_calendar) c
  WHERE p IS NOT NULL
  GROUP BY service_date)"""

TAGGED_CTE = """
tagged AS (SELECT clean.*, cal.day_type FROM clean JOIN cal USING (service_date))"""

_SBS_SUMS = ",\n         ".join(
    f"CAST(sum(CASE WHEN direction = '{d}' THEN {_hsum(*DEFAULT_BANDS[b])} ELSE 0 END) AS BIGINT) AS {b}_{d}"
    for b in SUMMARY_BANDS
    for d in ("board", "alight")
)
STATION_BANDS_CTE = f"""
sbs AS (
  SELECT year, station_id, min(station_name) AS station_name, day_type,
         {_SBS_SUMS}
  FROM tagged GROUP BY year, station_id, day_type)"""

_NBS_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in SUMMARY_COLUMNS)
NAME_BANDS_CTE = f"""
nbs AS (SELECT year, station_name, day_type, {_NBS_SUMS} FROM sbs GROUP BY year, station_name, day_type)"""

VOLUMES_CTE = """
vol AS (
  SELECT year, station_name,
    CAST(sum(CASE WHEN day_type = 'weekday' THEN rush_am_board + rush_pm_alight ELSE 0 END) AS BIGINT) AS r_volume,
    CAST(sum(CASE WHEN day_type = 'weekday' THEN rush_am_alight + rush_pm_board ELSE 0 END) AS BIGINT) AS b_volume,
    CAST(sum(CASE WHEN day_type = 'weekday' THEN afternoon_alight
                  WHEN day_type IN ('weekend', 'holiday') THEN total_alight ELSE 0 END) AS BIGINT) AS l_volume,
    CAST(sum(total_board + total_alight) AS BIGINT) AS total_volume
  FROM nbs GROUP BY year, station_name),
cls AS (
  SELECT *, r_volume + b_volume + l_volume AS s_volume,
    CASE WHEN r_volume + b_volume + l_volume = 0 THEN NULL
         WHEN r_volume >= b_volume AND r_volume >= l_volume THEN 'residential'
         WHEN b_volume >= l_volume THEN 'business' ELSE 'leisure' END AS category,
    CASE WHEN r_volume + b_volume + l_volume = 0 THEN NULL
         WHEN 2 * greatest(r_volume, b_volume, l_volume) >= r_volume + b_volume + l_volume THEN 'focus'
         WHEN 20 * (2 * greatest(r_volume, b_volume, l_volume) + least(r_volume, b_volume, l_volume)
                    - (r_volume + b_volume + l_volume)) >= r_volume + b_volume + l_volume THEN 'dominant'
         ELSE 'mixed' END AS tier,
    CASE WHEN r_volume + b_volume + l_volume = 0 THEN NULL
         ELSE r_volume::DOUBLE / (r_volume + b_volume + l_volume) END AS residential_share,
    CASE WHEN r_volume + b_volume + l_volume = 0 THEN NULL
         ELSE b_volume::DOUBLE / (r_volume + b_volume + l_volume) END AS business_share,
    CASE WHEN r_volume + b_volume + l_volume = 0 THEN NULL
         ELSE l_volume::DOUBLE / (r_volume + b_volume + l_volume) END AS leisure_share
  FROM vol)"""

COORDS_CTE = """
coords AS (SELECT station_id, any_value(lat) AS lat, any_value(lon) AS lon FROM station_coords GROUP BY station_id)"""

PROFILES_CTE = """
prof AS (
  SELECT cls.year, r.rep_station_id, cls.station_name, coords.lat, coords.lon, cls.category,
         cls.category || ' ' || cls.tier AS strategy, cls.residential_share, cls.business_share, cls.leisure_share
  FROM cls
  JOIN (SELECT year, station_name, min(station_id) AS rep_station_id FROM sbs GROUP BY year, station_name) r
    USING (year, station_name)
  JOIN coords ON coords.station_id = r.rep_station_id)"""

POINTS_CTE = """
pts AS (
  SELECT year, station_name, lat, lon, category, coalesce(strategy, '') AS strategy,
         coalesce(CASE WHEN isnan(residential_share) THEN 0 ELSE residential_share END, 0) AS residential_share,
         coalesce(CASE WHEN isnan(business_share) THEN 0 ELSE business_share END, 0) AS business_share,
         coalesce(CASE WHEN isnan(leisure_share) THEN 0 ELSE leisure_share END, 0) AS leisure_share
  FROM prof
  WHERE trim(station_name) <> '' AND lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_BASE = (CLEAN_CTE, CALENDAR_CTE, TAGGED_CTE)
_SUMMARY = _BASE + (STATION_BANDS_CTE, NAME_BANDS_CTE)
_CLASSIFIED = _SUMMARY + (VOLUMES_CTE,)
_MAP = _CLASSIFIED + (COORDS_CTE, PROFILES_CTE, POINTS_CTE)

CLEAN_RIDERSHIP_SQL = _with(CLEAN_CTE) + "SELECT * FROM clean"

CLEAN_DAY_CALENDAR_SQL = _with(CALENDAR_CTE) + "SELECT service_date, day_type, year, is_offday FROM cal"

BUILD_DAY_CALENDAR_SQL = """
SELECT d.service_date,
       CASE WHEN h.holiday_date IS NOT NULL THEN 'holiday'
            WHEN isodow(d.service_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
FROM (SELECT DISTINCT service_date FROM ridership_hourly) d
LEFT JOIN (SELECT DISTINCT holiday_date FROM public_holidays) h ON h.holiday_date = d.service_date"""

CLEAN_STATION_COORDS_SQL = """
SELECT station_id, any_value(trim(station_name)) AS station_name, any_value(line) AS line,
       any_value(lat) AS lat, any_value(lon) AS lon
FROM station_coords
WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
GROUP BY station_id"""

DAY_TYPE_TAGGING_SQL = _with(*_BASE) + (
    "SELECT year, service_date, line, station_id, station_name, direction, day_type, " + _HOURS + " FROM tagged"
)

BAND_TOTALS_SQL = _with(CLEAN_CTE) + (
    "SELECT year, service_date, line, station_id, station_name, direction, "
    + ", ".join(f"CAST({_hsum(*DEFAULT_BANDS[b])} AS BIGINT) AS {b}" for b in SUMMARY_BANDS)
    + " FROM clean"
)

STATION_BAND_SUMMARY_SQL = _with(*_BASE, STATION_BANDS_CTE) + "SELECT * FROM sbs"

NAME_BAND_SUMMARY_SQL = _with(*_SUMMARY) + "SELECT * FROM nbs"

USAGE_INDICES_SQL = _with(*_CLASSIFIED) + """
SELECT year, station_name, r_volume, b_volume, l_volume, total_volume,
       CASE WHEN total_volume = 0 THEN NULL ELSE r_volume::DOUBLE / total_volume END AS residential_index,
       CASE WHEN total_volume = 0 THEN NULL ELSE b_volume::DOUBLE / total_volume END AS business_index,
       CASE WHEN total_volume = 0 THEN NULL ELSE l_volume::DOUBLE / total_volume END AS leisure_index
FROM vol"""

USAGE_SHARES_SQL = _with(*_CLASSIFIED) + """
SELECT year, station_name, r_volume, b_volume, l_volume, s_volume,
       residential_share, business_share, leisure_share FROM cls"""

STATION_CATEGORY_SQL = _with(*_CLASSIFIED) + """
SELECT year, station_name, category,
       CASE WHEN s_volume = 0 THEN NULL
            ELSE greatest(r_volume, b_volume, l_volume)::DOUBLE / s_volume END AS top_share
FROM cls"""

STRATEGY_TIER_SQL = _with(*_CLASSIFIED) + """
SELECT year, station_name, category, tier, category || ' ' || tier AS strategy FROM cls"""

STATION_PROFILES_SQL = _with(*_CLASSIFIED, COORDS_CTE, PROFILES_CTE) + "SELECT * FROM prof"

STATION_LOCATIONS_SQL = _with(*_BASE, STATION_BANDS_CTE, COORDS_CTE) + """
SELECT sbs.year, sbs.station_name, coords.lat, coords.lon FROM sbs JOIN coords USING (station_id)"""

BUSIEST_STATION_SQL = _with(*_SUMMARY) + """
SELECT year, 'rush_am_board' AS kpi, station_name, rush_am_board AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY rush_am_board DESC, station_name, day_type) AS rn
  FROM nbs WHERE day_type IN ('weekday')) t WHERE rn = 1"""


def _kpi_sql(merged: bool) -> str:
    wk = " UNION ALL ".join(
        f"SELECT year, station_name, day_type, '{k}' AS kpi, {k} AS value FROM nbs WHERE day_type = 'weekday'"
        for k in ("rush_am_board", "rush_am_alight", "rush_pm_board", "rush_pm_alight")
    )
    if merged:
        src = (
            "(SELECT year, station_name, 'offday' AS day_type, "
            + ", ".join(
                f"sum({k}) AS {k}" for k in ("morning_board", "morning_alight", "afternoon_board", "afternoon_alight")
            )
            + " FROM nbs WHERE day_type IN ('weekend', 'holiday') GROUP BY year, station_name)"
        )
    else:
        src = "(SELECT * FROM nbs WHERE day_type IN ('weekend', 'holiday'))"
    off = " UNION ALL ".join(
        f"SELECT year, station_name, day_type, '{k}' AS kpi, {k} AS value FROM {src} o"
        for k in ("morning_board", "morning_alight", "afternoon_board", "afternoon_alight")
    )
    kpis = ", ".join(
        f"('{k}')"
        for k in (
            "rush_am_board", "rush_am_alight", "rush_pm_board", "rush_pm_alight",
            "morning_board", "morning_alight", "afternoon_board", "afternoon_alight",
        )
    )
    return _with(*_SUMMARY) + f"""
, cand AS ({wk} UNION ALL {off}),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY year, kpi ORDER BY value DESC, station_name, day_type) rn
                       FROM cand) t WHERE rn = 1),
grid AS (SELECT y.year, k.kpi FROM (SELECT DISTINCT year FROM nbs) y, (VALUES {kpis}) k(kpi))
SELECT grid.year, grid.kpi, coalesce(win.station_name, '-') AS station_name,
       CAST(coalesce(win.value, 0) AS BIGINT) AS value
FROM grid LEFT JOIN win USING (year, kpi)"""


KPI_BOARD_SQL = _kpi_sql(False)
KPI_BOARD_MERGED_OFFDAYS_SQL = _kpi_sql(True)

COMMUTER_QUADRANT_SQL = _with(*_SUMMARY) + """
, wd AS (SELECT year, station_name, rush_am_alight AS x_value, rush_pm_board AS y_value FROM nbs WHERE day_type = 'weekday'),
m AS (SELECT year, avg(x_value) AS avg_x, avg(y_value) AS avg_y FROM wd GROUP BY year)
SELECT wd.year, station_name, x_value, y_value, CAST(x_value + y_value AS BIGINT) AS score, avg_x, avg_y
FROM wd JOIN m USING (year) WHERE x_value > avg_x AND y_value > avg_y
ORDER BY year, score DESC, station_name"""

_PEAK = _hsum(*PEAK_BAND)
_OFF = f"""
, off AS (SELECT year, line, station_name, {_PEAK} AS peak FROM tagged WHERE day_type IN ('weekend', 'holiday'))"""

TOP_OFFDAY_LINES_SQL = _with(*_BASE) + _OFF + """
SELECT * FROM (
  SELECT year, line, peak_volume, CAST(rank() OVER (PARTITION BY year ORDER BY peak_volume DESC) AS INTEGER) AS rank
  FROM (SELECT year, line, CAST(sum(peak) AS BIGINT) AS peak_volume FROM off GROUP BY year, line) g) r
WHERE rank <= 3"""

TOP_LINE_STATIONS_SQL = _with(*_BASE) + _OFF + """
SELECT * FROM (
  SELECT year, line, station_name, peak_volume,
         CAST(rank() OVER (PARTITION BY year, line ORDER BY peak_volume DESC) AS INTEGER) AS rank
  FROM (SELECT year, line, station_name, CAST(sum(peak) AS BIGINT) AS peak_volume
        FROM off GROUP BY year, line, station_name) g) r
WHERE rank <= 5"""

LINE_PCT_OF_LEADER_SQL = (
    "WITH top AS (" + TOP_OFFDAY_LINES_SQL + """)
SELECT *, peak_volume::DOUBLE / coalesce(nullif(max(peak_volume) OVER (PARTITION BY year), 0), 1) * 100 AS pct_of_leader
FROM top"""
)

LINE_STATION_OFFDAY_SHARE_SQL = _with(*_BASE) + _OFF + """
, s AS (SELECT year, line, station_name, CAST(sum(peak) AS BIGINT) AS peak_volume FROM off GROUP BY year, line, station_name),
l AS (SELECT year, line, CAST(sum(peak_volume) AS BIGINT) AS line_volume FROM s GROUP BY year, line)
SELECT s.year, s.line, s.station_name, s.peak_volume, l.line_volume,
       CASE WHEN l.line_volume = 0 THEN NULL ELSE s.peak_volume::DOUBLE / l.line_volume END AS share
FROM s JOIN l USING (year, line)"""

STRATEGY_MAP_SQL = _with(*_CLASSIFIED, COORDS_CTE, PROFILES_CTE) + "SELECT * FROM prof ORDER BY station_name, year"

VALID_MAP_POINTS_SQL = _with(*_MAP) + "SELECT * FROM pts"

TIER_FROM_LABEL_SQL = _with(*_MAP) + """
SELECT year, station_name, strategy,
       CASE WHEN strategy LIKE '%focus%' THEN 'focus' WHEN strategy LIKE '%dominant%' THEN 'dominant'
            ELSE 'mixed' END AS tier
FROM pts"""


def _shortlist(share: str) -> str:
    return _with(*_MAP) + f"""
SELECT year, category, position, station_name, {share} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, category ORDER BY {share} DESC, station_name) AS INTEGER) AS position
  FROM pts) t
WHERE position <= 5"""


BUSINESS_SHARE_SHORTLIST_SQL = _shortlist("business_share")
LEISURE_SHARE_SHORTLIST_SQL = _shortlist("leisure_share")

MEAN_CATEGORY_SHARES_SQL = _with(*_MAP) + """
, grid AS (SELECT y.year, c.category FROM (SELECT DISTINCT year FROM prof) y,
           (VALUES ('residential'), ('business'), ('leisure')) c(category)),
m AS (SELECT year, category, count(*) AS stations, avg(business_share) AS mb, avg(leisure_share) AS ml
      FROM pts GROUP BY year, category)
SELECT grid.year, grid.category, CAST(coalesce(stations, 0) AS BIGINT) AS stations,
       coalesce(mb, 0.0) AS mean_business_share, coalesce(ml, 0.0) AS mean_leisure_share
FROM grid LEFT JOIN m USING (year, category)"""


def _vs_baseline(fixed: bool) -> str:
    if fixed:
        base = "SELECT DISTINCT year, 0.352 AS br, 0.285 AS bb, 0.363 AS bl FROM pts"
    else:
        base = ("SELECT year, avg(residential_share) AS br, avg(business_share) AS bb, avg(leisure_share) AS bl "
                "FROM pts GROUP BY year")
    parts = []
    for kind, share, b in (("residential", "residential_share", "br"), ("business", "business_share", "bb"),
                           ("leisure", "leisure_share", "bl")):
        parts.append(
            f"SELECT pts.year, station_name, '{kind}' AS kind, round({share} * 100, 1) AS station_pct, "
            f"round({b} * 100, 1) AS baseline_pct FROM pts JOIN base USING (year)"
        )
    return _with(*_MAP) + f", base AS ({base})\n" + " UNION ALL ".join(parts)


STATION_VS_BASELINE_SQL = _vs_baseline(False)
STATION_VS_FIXED_BASELINE_SQL = _vs_baseline(True)


# ---- load monitoring -------------------------------------------------------

_KEYED = f"(SELECT * REPLACE (trim(direction) AS direction), {_ALL_HOURS} AS s FROM ridership_hourly)"

RIDERSHIP_CORRECTION_LOG_SQL = f"""
WITH k AS {_KEYED},
v AS (SELECT service_date, station_id, direction, count(DISTINCT ({_HOURS})) AS versions
      FROM (SELECT service_date, station_id, direction, {_HOURS} FROM k GROUP BY ALL) g
      GROUP BY service_date, station_id, direction),
f AS (SELECT service_date, station_id, direction,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
             arg_min(s, (loaded_at, source_file, s)) AS first_total,
             arg_max(s, (loaded_at, source_file, s)) AS current_total
      FROM k GROUP BY service_date, station_id, direction)
SELECT service_date, station_id, direction, CAST(versions AS BIGINT) AS versions, first_loaded_at, last_loaded_at,
       CAST(first_total AS BIGINT) AS first_total, CAST(current_total AS BIGINT) AS current_total
FROM v JOIN f USING (service_date, station_id, direction)
WHERE versions >= 2"""

_NULL_CELLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in HOUR_COLUMNS)

RIDERSHIP_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT *, count(*) AS mult FROM ridership_hourly GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY service_date, station_id, trim(direction)
                                   ORDER BY loaded_at DESC, source_file DESC, {_ALL_HOURS} DESC,
                                            {_REPORTED} DESC, {_HOUR_KEYS},
                                            station_name DESC, line DESC, year DESC NULLS LAST) = 1 AS winner
      FROM d)
SELECT source_file, CAST(sum(mult) AS BIGINT) AS row_count, CAST(sum(mult) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN winner THEN 0 ELSE mult END) AS BIGINT) AS superseded_rows,
       CAST(sum(({_NULL_CELLS}) * mult) AS BIGINT) AS null_hour_cells,
       CAST(sum(CASE WHEN year IS NULL THEN mult ELSE 0 END) AS BIGINT) AS null_years,
       min(service_date) AS first_service_date, max(service_date) AS last_service_date,
       min(loaded_at) AS min_loaded_at
FROM r GROUP BY source_file"""

LATE_ARRIVALS_SQL = """
SELECT service_date, station_id, direction, source_file, loaded_at,
       CAST(CAST(loaded_at AS DATE) - service_date AS INTEGER) AS lag_days
FROM ridership_hourly
WHERE CAST(loaded_at AS DATE) - service_date > 45"""

CALENDAR_DISAGREEMENTS_SQL = _with(CALENDAR_CTE) + """
, der AS (""" + BUILD_DAY_CALENDAR_SQL + """),
n AS (SELECT service_date, count(*) AS c FROM ridership_hourly GROUP BY service_date)
SELECT coalesce(cal.service_date, der.service_date) AS service_date, cal.day_type AS supplied_type,
       der.day_type AS derived_type, CAST(coalesce(n.c, 0) AS BIGINT) AS ridership_rows
FROM cal FULL OUTER JOIN der ON cal.service_date = der.service_date
LEFT JOIN n ON n.service_date = coalesce(cal.service_date, der.service_date)
WHERE cal.day_type IS DISTINCT FROM der.day_type"""

STATIONS_WITHOUT_COORDINATES_SQL = _with(CLEAN_CTE) + f"""
, usable AS ({CLEAN_STATION_COORDS_SQL}),
names AS (SELECT station_id, min(station_name) AS station_name, min(line) AS line FROM clean GROUP BY station_id),
cnt AS (SELECT station_id, count(*) AS row_count FROM ridership_hourly GROUP BY station_id)
SELECT cnt.station_id, names.station_name, names.line, CAST(row_count AS BIGINT) AS row_count,
       CASE WHEN cnt.station_id IN (SELECT station_id FROM station_coords) THEN 'bad_coordinates' ELSE 'no_row' END AS reason
FROM cnt LEFT JOIN names USING (station_id)
WHERE cnt.station_id NOT IN (SELECT station_id FROM usable)"""

STATION_NAME_VARIANTS_SQL = """
SELECT station_id, CAST(count(DISTINCT station_name) AS BIGINT) AS raw_variants,
       CAST(count(DISTINCT trim(station_name)) AS BIGINT) AS trimmed_variants,
       list_sort(list(DISTINCT trim(station_name))) AS names
FROM ridership_hourly GROUP BY station_id HAVING count(DISTINCT station_name) >= 2"""

STATED_YEAR_CHECK_SQL = """
SELECT source_file, CAST(sum(CAST(year IS NULL AS INTEGER)) AS BIGINT) AS null_year,
       CAST(sum(CAST(year IS NOT NULL AND year <> year(service_date) AS INTEGER)) AS BIGINT) AS wrong_year
FROM ridership_hourly GROUP BY source_file
HAVING sum(CAST(year IS NULL AS INTEGER)) > 0 OR sum(CAST(year IS NOT NULL AND year <> year(service_date) AS INTEGER)) > 0"""

NULL_HOUR_RATES_SQL = _with(CLEAN_CTE) + " UNION ALL ".join(
    f"SELECT year, line, {h} AS hour, CAST(count(*) AS BIGINT) AS cells, "
    f"CAST(sum(CAST(h{h:02d} IS NULL AS INTEGER)) AS BIGINT) AS null_cells, "
    f"sum(CAST(h{h:02d} IS NULL AS INTEGER)) / count(*) AS null_rate FROM clean GROUP BY year, line"
    for h in HOURS
)

# ---- network analysis -------------------------------------------------------

STATION_ACTIVITY_SPAN_SQL = _with(CLEAN_CTE) + """
SELECT station_id, min(line) AS line, min(station_name) AS station_name, min(service_date) AS first_date,
       max(service_date) AS last_date, CAST(count(DISTINCT service_date) AS BIGINT) AS active_days
FROM clean GROUP BY station_id"""

DAY_TYPE_COUNTS_SQL = _with(CALENDAR_CTE) + """
SELECT year, day_type, CAST(count(*) AS BIGINT) AS days FROM cal GROUP BY year, day_type"""

LINE_CATEGORY_MIX_SQL = _with(*_CLASSIFIED) + """
, lines AS (SELECT station_id, min(line) AS line FROM clean GROUP BY station_id),
st AS (SELECT DISTINCT year, station_id, station_name FROM sbs)
SELECT st.year, lines.line, cls.category, CAST(count(DISTINCT st.station_id) AS BIGINT) AS stations
FROM st JOIN lines USING (station_id) LEFT JOIN cls USING (year, station_name)
GROUP BY st.year, lines.line, cls.category"""

INTERCHANGE_STATIONS_SQL = _with(CLEAN_CTE) + f"""
SELECT year, station_name, CAST(count(DISTINCT station_id) AS BIGINT) AS station_count,
       CAST(count(DISTINCT line) AS BIGINT) AS line_count, list_sort(list(DISTINCT line)) AS lines,
       CAST(sum({_ALL_HOURS}) AS BIGINT) AS total_riders
FROM clean GROUP BY year, station_name HAVING count(DISTINCT station_id) >= 2"""

CATEGORY_TIER_COUNTS_SQL = _with(*_CLASSIFIED) + """
SELECT year, category, tier, CAST(count(*) AS BIGINT) AS stations FROM cls GROUP BY year, category, tier"""

CATEGORY_CHANGES_SQL = _with(*_CLASSIFIED) + """
SELECT c.station_name, c.year, p.category AS previous_category, c.category
FROM cls c JOIN cls p ON p.station_name = c.station_name AND p.year = c.year - 1
WHERE c.category IS DISTINCT FROM p.category"""

_TOTALS = f"""
, tot AS (SELECT year, station_name,
                 CAST(sum(CASE WHEN direction = 'board' THEN {_ALL_HOURS} ELSE 0 END) AS BIGINT) AS boardings,
                 CAST(sum(CASE WHEN direction = 'alight' THEN {_ALL_HOURS} ELSE 0 END) AS BIGINT) AS alightings,
                 CAST(sum({_ALL_HOURS}) AS BIGINT) AS total_riders
          FROM clean GROUP BY year, station_name)"""

STATION_YEAR_TOTALS_SQL = _with(CLEAN_CTE) + _TOTALS + """
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total_riders DESC) AS INTEGER) AS rank FROM tot"""

STATION_YOY_GROWTH_SQL = _with(CLEAN_CTE) + _TOTALS + """
SELECT c.station_name, c.year, c.total_riders, p.total_riders AS previous_total,
       CASE WHEN p.total_riders = 0 THEN NULL
            ELSE (c.total_riders - p.total_riders)::DOUBLE / p.total_riders END AS growth
FROM tot c JOIN tot p ON p.station_name = c.station_name AND p.year = c.year - 1"""

LINE_DAILY_TOTALS_SQL = _with(CLEAN_CTE) + f"""
SELECT line, service_date,
       CAST(sum(CASE WHEN direction = 'board' THEN {_ALL_HOURS} ELSE 0 END) AS BIGINT) AS boardings,
       CAST(sum(CASE WHEN direction = 'alight' THEN {_ALL_HOURS} ELSE 0 END) AS BIGINT) AS alightings,
       CAST(count(DISTINCT station_id) AS BIGINT) AS stations
FROM clean GROUP BY line, service_date"""

LINE_MONTHLY_TOTALS_SQL = _with(CLEAN_CTE) + f"""
SELECT line, year, CAST(month(service_date) AS INTEGER) AS month, CAST(sum({_ALL_HOURS}) AS BIGINT) AS riders,
       CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
       CAST(count(DISTINCT service_date) AS BIGINT) AS service_days
FROM clean GROUP BY line, year, month(service_date)"""

HOURLY_PROFILE_BY_LINE_SQL = _with(*_BASE) + " UNION ALL ".join(
    f"SELECT year, line, day_type, direction, {h} AS hour, CAST(sum(coalesce(h{h:02d}, 0)) AS BIGINT) AS riders, "
    f"CAST(count(h{h:02d}) AS BIGINT) AS reported_cells FROM tagged GROUP BY year, line, day_type, direction"
    for h in HOURS
)

_PEAK_SUMS = ", ".join(f"sum(coalesce(h{h:02d}, 0)) AS s{h:02d}" for h in HOURS)
_PEAK_MAX = "greatest(" + ", ".join(f"s{h:02d}" for h in HOURS) + ")"
_PEAK_HOUR = "CASE " + " ".join(f"WHEN s{h:02d} = {_PEAK_MAX} THEN {h}" for h in HOURS) + " END"

PEAK_HOUR_BY_STATION_SQL = _with(*_BASE) + f"""
, g AS (SELECT year, station_id, min(station_name) AS station_name, day_type, direction, {_PEAK_SUMS}
        FROM tagged GROUP BY year, station_id, day_type, direction)
SELECT year, station_id, station_name, day_type, direction,
       CAST(CASE WHEN {_PEAK_MAX} > 0 THEN {_PEAK_HOUR} END AS INTEGER) AS peak_hour,
       CAST({_PEAK_MAX} AS BIGINT) AS peak_riders
FROM g"""

RUSH_HOUR_SHARE_SQL = _with(*_SUMMARY) + """
SELECT year, station_name,
       CAST(rush_am_board + rush_am_alight + rush_pm_board + rush_pm_alight AS BIGINT) AS rush_riders,
       CAST(total_board + total_alight AS BIGINT) AS weekday_riders,
       CASE WHEN total_board + total_alight = 0 THEN NULL
            ELSE (rush_am_board + rush_am_alight + rush_pm_board + rush_pm_alight)::DOUBLE
                 / (total_board + total_alight) END AS rush_share
FROM nbs WHERE day_type = 'weekday'"""

NET_FLOW_BY_STATION_SQL = _with(*_BASE, STATION_BANDS_CTE) + """
SELECT year, station_id, station_name, day_type, CAST(total_alight - total_board AS BIGINT) AS net_total,
       CAST(rush_am_alight - rush_am_board AS BIGINT) AS net_rush_am
FROM sbs"""

HOLIDAY_EFFECT_BY_LINE_SQL = _with(*_BASE) + f"""
, d AS (SELECT year, line, service_date, day_type, sum({_ALL_HOURS}) AS t
        FROM tagged GROUP BY year, line, service_date, day_type),
a AS (SELECT year, line, avg(CASE WHEN day_type = 'weekday' THEN t END) AS weekday_avg,
             avg(CASE WHEN day_type = 'weekend' THEN t END) AS weekend_avg,
             avg(CASE WHEN day_type = 'holiday' THEN t END) AS holiday_avg
      FROM d GROUP BY year, line)
SELECT *, CASE WHEN weekday_avg = 0 THEN NULL ELSE holiday_avg / weekday_avg END AS holiday_ratio FROM a"""

_STATION_DAYS = f"""
, sd AS (SELECT station_id, service_date, day_type, min(year) AS year, CAST(sum({_ALL_HOURS}) AS BIGINT) AS total
         FROM tagged GROUP BY station_id, service_date, day_type)"""

RIDERSHIP_ANOMALIES_SQL = _with(*_BASE) + _STATION_DAYS + """
, m AS (SELECT station_id, year, day_type, count(*) AS n,
               quantile_disc(total, 0.5) AS baseline
        FROM sd GROUP BY station_id, year, day_type)
SELECT sd.station_id, sd.service_date, sd.day_type, sd.total, CAST(m.baseline AS BIGINT) AS baseline,
       CASE WHEN m.baseline = 0 THEN NULL ELSE sd.total::DOUBLE / m.baseline END AS ratio
FROM sd JOIN m USING (station_id, year, day_type)
WHERE m.n >= 5 AND (sd.total < 0.5 * m.baseline OR sd.total > 2 * m.baseline)"""

COVERAGE_GAPS_SQL = _with(CLEAN_CTE, CALENDAR_CTE) + """
, d AS (SELECT DISTINCT station_id, service_date FROM clean),
f AS (SELECT station_id, min(service_date) AS first FROM d GROUP BY station_id),
s AS (SELECT station_id, year(service_date) AS year, count(*) AS seen FROM d JOIN cal USING (service_date) GROUP BY ALL)
SELECT s.station_id, CAST(s.year AS INTEGER) AS year, count(*) AS expected_days, seen AS days_with_rows, count(*) - seen AS missing_days
FROM s JOIN f USING (station_id) JOIN cal ON year(cal.service_date) = s.year AND cal.service_date >= first
GROUP BY s.station_id, s.year, seen"""

STATION_DEMAND_SHIFTS_SQL = _with(*_BASE) + f"""
, d AS (SELECT station_id, service_date, sum({_ALL_HOURS}) AS t FROM tagged WHERE day_type = 'weekday'
        GROUP BY station_id, service_date HAVING count(DISTINCT direction) = 2),
c AS (SELECT a.station_id, b.service_date AS shift_date,
             count(*) FILTER (a.service_date < b.service_date) AS n1, count(*) FILTER (a.service_date >= b.service_date) AS n2,
             avg(a.t) FILTER (a.service_date < b.service_date) AS m1, avg(a.t) FILTER (a.service_date >= b.service_date) AS m2,
             n1 * var_pop(a.t) FILTER (a.service_date < b.service_date) + n2 * var_pop(a.t) FILTER (a.service_date >= b.service_date) AS cost
      FROM d a JOIN d b USING (station_id) GROUP BY a.station_id, b.service_date HAVING n1 >= 20 AND n2 >= 20)
SELECT station_id, shift_date, n1 AS days_before, n2 AS days_after, m1 AS mean_before, m2 AS mean_after
FROM c QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY cost, shift_date) = 1"""

STATION_OFFDAY_LIFT_SQL = _with(*_BASE) + f"""
, d AS (SELECT year, station_name, service_date, day_type, sum({_ALL_HOURS}) AS t
        FROM tagged GROUP BY year, station_name, service_date, day_type),
a AS (SELECT year, station_name,
             CAST(sum(CAST(day_type = 'weekday' AS INTEGER)) AS BIGINT) AS weekday_days,
             CAST(sum(CAST(day_type <> 'weekday' AS INTEGER)) AS BIGINT) AS offday_days,
             avg(CASE WHEN day_type = 'weekday' THEN t END) AS weekday_avg,
             avg(CASE WHEN day_type <> 'weekday' THEN t END) AS offday_avg
      FROM d GROUP BY year, station_name)
SELECT *, CASE WHEN weekday_avg = 0 THEN NULL ELSE offday_avg / weekday_avg END AS offday_lift FROM a"""

STATION_RANK_MOVERS_SQL = _with(CLEAN_CTE) + _TOTALS + """
, r AS (SELECT station_name, year, CAST(rank() OVER (PARTITION BY year ORDER BY total_riders DESC) AS INTEGER) AS rank
        FROM tot)
SELECT c.station_name, c.year, c.rank, p.rank AS previous_rank, CAST(p.rank - c.rank AS INTEGER) AS rank_change
FROM r c JOIN r p ON p.station_name = c.station_name AND p.year = c.year - 1"""

LINE_TRANSFER_LOAD_SQL = _with(*_BASE) + f"""
, hubs AS (SELECT year, station_name FROM clean GROUP BY year, station_name HAVING count(DISTINCT station_id) >= 2),
loads AS (SELECT year, station_name, line, day_type, CAST(sum({_ALL_HOURS}) AS BIGINT) AS riders
          FROM tagged SEMI JOIN hubs USING (year, station_name) GROUP BY ALL)
SELECT *, riders / nullif(CAST(sum(riders) OVER (PARTITION BY year, station_name, day_type) AS DOUBLE), 0) AS line_share
FROM loads"""

STATION_DAY_PROFILE_SQL = _with(CLEAN_CTE) + " UNION ALL ".join(
    f"SELECT station_id, min(station_name), min(line), service_date, '{band}' AS band, CAST(sum({_hsum(*DEFAULT_BANDS[band])}) AS BIGINT) AS riders "
    "FROM clean GROUP BY station_id, service_date"
    for band in SUMMARY_BANDS
)

INCOMPLETE_FILE_LOADS_SQL = """
WITH loaded AS (SELECT source_file AS file_name, count(*) AS n FROM (SELECT DISTINCT * FROM ridership_hourly) GROUP BY 1),
both_sides AS (SELECT file_name, expected_rows, coalesce(n, 0) AS n FROM export_row_counts FULL JOIN loaded USING (file_name))
SELECT file_name,
       CASE WHEN expected_rows IS NULL THEN 'unlisted' WHEN n = expected_rows THEN 'complete' WHEN n > expected_rows THEN 'surplus'
            WHEN n = 0 THEN 'missing' ELSE 'partial' END AS status,
       expected_rows, n AS loaded_rows, expected_rows - n AS missing_rows
FROM both_sides"""

REEXPORT_REQUESTS_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY)) AS DATE) AS d FROM ridership_hourly),
missing AS (
  SELECT DISTINCT p.station_id, days.d FROM station_service_periods p JOIN days ON days.d BETWEEN p.active_from AND coalesce(p.active_to, days.d)
  EXCEPT SELECT station_id, service_date FROM ridership_hourly),
marked AS (SELECT *, lag(d) OVER w IS DISTINCT FROM d - 1 AS new FROM missing WINDOW w AS (PARTITION BY station_id ORDER BY d)),
runs AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY station_id ORDER BY d) AS run FROM marked)
SELECT station_id, min(d) AS gap_start, max(d) AS gap_end, count(*) AS missing_days FROM runs GROUP BY station_id, run"""


def _yearly_riders(name: str, rows: str) -> str:
    """Cleaned riders per year and station name of the raw rows that ``rows`` picks, ranked."""
    clean = CLEAN_CTE.replace("clean AS", f"{name}_rows AS").replace("FROM ridership_hourly", f"FROM ridership_hourly WHERE {rows}")
    return clean + f""",
{name} AS (SELECT year, station_name, CAST(sum({_ALL_HOURS}) AS BIGINT) AS riders,
                  CAST(rank() OVER (PARTITION BY year ORDER BY sum({_ALL_HOURS}) DESC) AS INTEGER) AS place
           FROM {name}_rows GROUP BY year, station_name)"""


ANNUAL_FIGURES_RESTATEMENT_SQL = _with(
    _yearly_riders("closing", "loaded_at < make_timestamptz(year(service_date) + 1, 2, 1, 0, 0, 0, 'UTC')"), _yearly_riders("today", "true")
) + """
SELECT year, station_name, coalesce(c.riders, 0) AS closing_riders, coalesce(t.riders, 0) AS current_riders,
       coalesce(t.riders, 0) - coalesce(c.riders, 0) AS difference, c.place AS closing_rank, t.place AS current_rank
FROM closing c FULL JOIN today t USING (year, station_name)"""
