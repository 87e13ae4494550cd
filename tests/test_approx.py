"""Approximate and unfixed jobs against brute-force answers computed in DuckDB."""

from __future__ import annotations

import math

from switchyard.plans.entries import queries as entries
from switchyard.plans.quality import queries as quality
from switchyard.plans.ridership import queries as ridership
from switchyard.plans.risk import queries as risk
from switchyard.plans.risk import reference_sql as risk_sql
from switchyard.plans.trains import queries as trains
from tests.support import normalized, spark_rows


def test_distinct_customers_within_five_percent(spark, sf_small, con_small):
    exact = dict(con_small.execute(f"WITH {risk_sql.RISK_STEPS} SELECT CAST(ts AS DATE), count(DISTINCT customer) "
                                   "FROM risk WHERE customer IS NOT NULL GROUP BY 1").fetchall())
    got = {r["day"]: r["approx_customers"] for r in risk.approx_distinct_customers_daily(spark, sf_small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_trains_within_five_percent(spark, sf_small, con_small):
    exact = {(s, d): n for s, d, n in con_small.execute(
        "SELECT station_id, CAST(epoch_ms(key_timestamp) AS DATE), count(DISTINCT train_id) FROM "
        "(SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM arrivals) GROUP BY 1, 2").fetchall()}
    got = {(r["station_id"], r["day"]): r["approx_trains"]
           for r in trains.approx_distinct_trains_per_station(spark, sf_small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_stations_meet_the_error_bound(spark, sf_small, con_small):
    counts = dict(con_small.execute("SELECT station_id, count(*) FROM (SELECT DISTINCT ON (topic, \"partition\", "
                                    "\"offset\") * FROM turnstile_entries) GROUP BY 1").fetchall())
    n = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    got = {r["station_id"]: r["approx_entries"] for r in entries.approx_heavy_stations(spark, sf_small).collect()}
    assert len(got) <= 40
    assert all(s in got for s, c in counts.items() if c > twentieth + 0.001 * n)
    assert all(abs(v - counts[s]) <= 0.001 * n for s, v in got.items())


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    return any(v == got and abs(i - target) <= 0.01 * n + 1 for i, v in enumerate(values, start=1))


def test_hourly_quantiles_pick_ranked_values(spark, sf_small, con_small):
    hourly = {}
    for station, n in con_small.execute(
            "SELECT station_id, count(*) FROM (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * "
            "FROM turnstile_entries) GROUP BY station_id, key_timestamp // 3600000").fetchall():
        hourly.setdefault(station, []).append(n)
    for r in entries.approx_hourly_entry_quantiles(spark, sf_small).collect():
        values = hourly[r["station_id"]]
        assert r["n_hours"] == len(values)
        assert _rank_ok(values, 0.5, r["p50"]) and _rank_ok(values, 0.95, r["p95"])


def test_score_quantiles_pick_ranked_values(spark, sf_small, con_small):
    scores = {}
    for year, score in con_small.execute(f"SELECT birthYear, score FROM ({risk_sql.STATIC_ENRICHMENT_SQL}) "
                                         "WHERE score IS NOT NULL").fetchall():
        scores.setdefault(year, []).append(score)
    got = risk.approx_score_quantiles_by_birth_year(spark, sf_small).collect()
    assert {r["birthYear"] for r in got} == set(scores)
    for r in got:
        values = scores[r["birthYear"]]
        assert r["n"] == len(values)
        assert _rank_ok(values, 0.5, r["p50"]) and _rank_ok(values, 0.9, r["p90"])


def test_watermarked_counts_equal_per_message_watermark(spark, odd_dir, con_odd):
    want = con_odd.execute("""
        WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM turnstile_entries),
        w AS (SELECT *, max(key_timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)
        SELECT station_id, epoch_ms(key_timestamp // 900000 * 900000) AS window_start,
               epoch_ms(key_timestamp // 900000 * 900000 + 900000) AS window_end, count(*) AS entries
        FROM w WHERE prior IS NULL OR key_timestamp // 900000 * 900000 + 900000 > prior - 600000
        GROUP BY 1, 2, 3""").fetchall()
    assert spark_rows(quality.turnstile_window_counts_watermarked(spark, odd_dir)) == normalized(want)


def test_forecast_covers_a_week_and_repeats_observed_means(spark, sf_small):
    forecast = ridership.ridership_forecast(spark, sf_small)
    per_station = {r[0]: r[1] for r in forecast.groupBy("station_id").count().collect()}
    assert set(per_station.values()) == {168}
    assert forecast.where("forecast_entries IS NULL").count() == 0


def test_forecast_is_the_mean_over_observed_days(spark, tmp_path):
    # Made-up entries on Monday and Tuesday: station 1 has four at 08:00 of the first day, station 2 one at 09:00.
    monday = 1_777_852_800_000
    hour = 3_600_000
    entries = [("t", 0, i, monday + 8 * hour, 1) for i in range(4)] + [
        ("t", 0, 4, monday + 9 * hour, 2), ("t", 0, 5, monday + 33 * hour, 2)]
    spark.createDataFrame(entries, "topic string, partition int, offset long, key_timestamp long, station_id long") \
        .write.parquet(str(tmp_path / "turnstile_entries.parquet"))
    seed = [(1, "A", "05/01/2026", 100.0, 50.0, 20.0, 1000), (3, "C", "05/01/2026", 100.0, 50.0, 20.0, 1000)]
    spark.createDataFrame(seed, "station_id long, station_name string, month_beginning string, avg_weekday_rides double, "
                                "avg_saturday_rides double, avg_sunday_holiday_rides double, month_total long") \
        .write.parquet(str(tmp_path / "ridership_seed.parquet"))
    spark.createDataFrame([(h, 0.1) for h in range(24)], "hour int, ridership_ratio double") \
        .write.parquet(str(tmp_path / "ridership_curve.parquet"))
    got = {(r["station_id"], r["hour"].weekday(), r["hour"].hour): (r["forecast_entries"], r["basis"])
           for r in ridership.ridership_forecast(spark, str(tmp_path)).collect()}
    assert got[1, 0, 8] == (2.0, "history") and got[1, 0, 7] == (0.0, "history") and got[2, 2, 9] == (1.0, "history")
    assert got[1, 5, 8] == (5.0, "seed") and got[3, 0, 8] == (10.0, "seed") and got[3, 6, 8] == (2.0, "seed")
