"""DuckDB reference query for the stratum silhouette. Computes all pairwise distances, so use it on small data."""

from tallywave.plans.inputs_sql import INDICATORS, POOLED, format_columns, rate

STRATUM_SILHOUETTE = f"""{POOLED},
profiles AS (
    SELECT state_fips, _ststr, {format_columns(INDICATORS, rate("#") + " AS #")}
    FROM pooled WHERE state_fips + _ststr IS NOT NULL GROUP BY ALL
),
areas AS (
    SELECT state_fips, _ststr,
        [{format_columns(INDICATORS, "coalesce((# - avg(#) OVER ()) / nullif(stddev_pop(#) OVER (), 0), 0)")}] AS z
    FROM profiles WHERE list_count([{INDICATORS}]) = 8
),
distances AS (
    SELECT here.state_fips, here._ststr, there.state_fips AS other, avg(list_distance(here.z, there.z)) AS mean
    FROM areas here JOIN areas there ON here.state_fips <> there.state_fips OR here._ststr <> there._ststr
    GROUP BY ALL
),
sides AS (
    SELECT state_fips, _ststr, min(mean) FILTER (other = state_fips) AS a, min(mean) FILTER (other <> state_fips) AS b
    FROM distances GROUP BY ALL
)
SELECT state_fips, count(*) AS n_areas,
    avg(if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0))) AS mean_silhouette
FROM sides GROUP BY ALL"""
