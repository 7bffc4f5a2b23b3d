"""Every query that SQL can state, compared with DuckDB over the whole tables."""

from __future__ import annotations

import pytest

from conftest import data_dir, table_dirs
from mintaka.plans import bars, candles, cars, census, clustering, graph, streams, weather
from oracle import compare

CASES = [
    (candles, "candles_explode"),
    (candles, "payload_validation"),
    (candles, "candles_distinct_rows"),
    (candles, "candle_revisions"),
    (candles, "candle_time_text"),
    (candles, "first_candles"),
    (candles, "last_candles"),
    (candles, "candle_means_by_symbol"),
    (candles, "candle_daily_bars"),
    (candles, "candle_sliding_means"),
    (candles, "poll_running_means"),
    (candles, "poll_new_candles"),
    (candles, "candle_late_payloads"),
    (candles, "candle_volume_corrections"),
    (candles, "poll_sessions"),
    (streams, "candle_ingest_stream"),
    (streams, "candle_stream_dedup"),
    (streams, "candle_stream_means"),
    (streams, "candle_snapshot_stream"),
    (streams, "candle_stream_sliding_means"),
    (streams, "candle_stream_late_report"),
    (streams, "candle_revision_merge"),
    (streams, "poll_outage_alerts"),
    (bars, "bars_previous_high"),
    (bars, "bars_split_by_cutoff"),
    (bars, "daily_bars_range"),
    (bars, "daily_bars_validation"),
    (bars, "daily_bars_export"),
    (bars, "bars_shared_calendar"),
    (bars, "bars_candle_reconciliation"),
    (cars, "cars_typed"),
    (cars, "cars_per_model_year"),
    (cars, "cylinders_per_model_year"),
    (cars, "model_year_shares"),
    (cars, "model_year_pie_layout"),
    (cars, "acceleration_histogram"),
    (graph, "graph_edges_resolved"),
    (graph, "group_sizes"),
    (graph, "node_degrees"),
    (graph, "node_clustering"),
    (graph, "graph_json_load"),
    (graph, "isolated_nodes"),
    (graph, "group_link_weights"),
    (graph, "graph_description"),
    (census, "census_clean"),
    (census, "census_category_index"),
    (census, "census_rule_score_auc"),
    (clustering, "points_parse"),
    (clustering, "centroid_seeds_parse"),
    (clustering, "nearest_seed_centroid"),
    (clustering, "point_seed_distances"),
    (clustering, "cluster_means"),
    (clustering, "seed_clustering_cost"),
    (weather, "weather_type_counts"),
    (weather, "weather_type_shares"),
    (weather, "weather_share_labels"),
    (weather, "weather_pie_layout"),
    (weather, "weather_type_extremes"),
    (weather, "weather_extents"),
    (weather, "heavy_precipitation_days_per_year"),
    (weather, "weather_rescaled"),
    (weather, "wind_histogram"),
    (weather, "wind_histogram_fine"),
    (weather, "wind_histogram_resolutions"),
    (weather, "wind_modal_bins"),
]


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, module, name, root):
    fn = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    problems = compare(fn(spark, root), sql, root)
    assert not problems, "\n".join(problems)


# The dashboard, graph and census tables stay small at the largest test scale,
# so their statements are also checked there.
LARGER = [c for c in CASES if c[0] in (weather, cars, graph, census)]


@pytest.mark.parametrize("module,name", LARGER, ids=[n for _, n in LARGER])
def test_matches_sql_at_the_largest_scale(spark, module, name):
    root = f"{data_dir()}/sf0.1"
    problems = compare(getattr(module, name)(spark, root), getattr(module, f"{name.upper()}_SQL"), root)
    assert not problems, "\n".join(problems)
