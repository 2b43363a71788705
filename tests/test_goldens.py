"""Small hand-built tables with known results: ties, window edges, late rows.

Each test writes a few rows as Parquet tables in a temporary folder and runs
the job on that folder exactly as on real data.
"""

from __future__ import annotations

from collections import Counter

from tideline.plans import biz_logs, code_lines, hot_items, page_views, rules
from tideline.sources.tables import SCHEMAS


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_hot_items_ranks_with_ties_broken_by_item(spark, tmp_path):
    folder = str(tmp_path)
    views = {1: 3, 2: 2, 3: 2, 4: 1}
    rows, seq = [], 0
    for item, n in views.items():
        for _ in range(n):
            seq += 1
            rows.append((seq, 7, item, 1, "pv", 3600))
    for _ in range(4):
        seq += 1
        rows.append((seq, 7, 5, 1, "buy", 3600))
    _write(spark, folder, "behavior_log", rows)
    got = sorted(tuple(r) for r in hot_items.hot_items(spark, folder).collect())
    want = sorted(
        (end * 1000, item, views[item], rank)
        for end in range(3900, 7201, 300)
        for rank, item in enumerate([1, 2, 3], start=1)
    )
    assert got == want


def test_items_with_equal_counts_in_the_same_windows_rank_by_id(spark):
    # Made-up views: items tied in five minutes, some of them viewed again, and a view without an item.
    views = [(item, 100) for item in (9, 8, 7, 6, 5, None)] + [(8, 100), (7, 1000), (9, 3600), (9, 3700)]
    got = hot_items.rank_window_items(spark.createDataFrame(views, "item_id long, ts_s long"), n=2)
    want = []
    for end in range(300, 7500, 300):
        held = Counter(item for item, ts in views if end - 3600 <= ts < end)
        best = sorted(held.items(), key=lambda v: (-v[1], v[0] or 0))[:2]
        want += [(end * 1000, item, n, rank) for rank, (item, n) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[3])) == want


def test_out_of_order_lines_and_a_late_row(spark, tmp_path):
    folder = str(tmp_path)
    base = 1555637500000
    offsets = [80, 86, 90, 91, 92, 93, 94, 81, 83]
    lines = [(i + 1, f"001,{base + s * 1000}") for i, s in enumerate(offsets)]
    _write(spark, folder, "code_lines", lines)
    got = {
        (r.window_start.timestamp() * 1000 - base) / 1000: (r.event_count, r.first_time.timestamp() * 1000 - base,
                                                            r.last_time.timestamp() * 1000 - base)
        for r in code_lines.out_of_order_summary(spark, folder).collect()
    }
    # the row at 81 s arrives after the watermark (94 - 10 = 84) passed 83 and is dropped;
    # the row at 83 s is behind the watermark but its window [83, 86) is still open
    assert got == {
        80: (1, 80000, 80000),
        83: (1, 83000, 83000),
        86: (1, 86000, 86000),
        89: (2, 90000, 91000),
        92: (3, 92000, 94000),
    }


def _biz_rows(values, biz_id=1, start_ms=1741000000000):
    return [
        (i + 1, "order", biz_id, start_ms + i * 1000, v, "k=v") for i, v in enumerate(values)
    ]


def test_keyed_value_state_jobs(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, "biz_logs", _biz_rows([3, 5, 7, 4, 2]))
    pairs = [(r.pair_no, r.last_seq, r.avg_attr) for r in biz_logs.pairwise_average(spark, folder).collect()]
    assert sorted(pairs) == [(1, 2, 4), (2, 4, 5)]
    prior = {r.seq: r.prior_total for r in biz_logs.prior_running_total(spark, folder).collect()}
    assert prior == {1: 0, 2: 3, 3: 8, 4: 15, 5: 19}
    reduced = {r.seq: r.reduced for r in biz_logs.rolling_reduce_attr(spark, folder).collect()}
    assert reduced == {1: 3, 2: 8, 3: 15, 4: 19, 5: 21}


def test_parity_chain_drops_zeros_and_sums_per_parity(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, "biz_logs", _biz_rows([0, 33, 30, 31, -3]))
    got = {r.seq: (r.parity, r.running_sum) for r in biz_logs.parity_running_sum(spark, folder).collect()}
    assert got == {2: (1, 66), 3: (0, 60), 4: (1, 128), 5: (-1, -6)}


def test_config_gate_and_side_output(spark, tmp_path):
    folder = str(tmp_path)
    logs, seq = [], 0
    for t in (0, 1000, 2000, 3000):
        for biz in range(4):
            seq += 1
            logs.append((seq, f"biz{biz}", biz, 1741000000000 + t, biz, None))
    _write(spark, folder, "biz_logs", logs)
    _write(spark, folder, "config_updates", [(1, 1741000001000, "1"), (2, 1741000003000, "x")])
    outcomes = [r.outcome for r in biz_logs.config_gated_logs(spark, folder).collect()]
    assert outcomes.count("pass") == 8 and outcomes.count("reject") == 8
    routes = [r.route for r in biz_logs.biz_id_side_output(spark, folder).collect()]
    assert routes.count("side") == 4


def test_pairing_rule_pairs_waiting_rows_with_the_next_second(spark, tmp_path):
    folder = str(tmp_path)
    shapes = ["cart", "cart", "buy", "buy", "cart", "buy"]
    behavior = [(i + 1, 9, 100 + i, 1, b, 1741000000 + i) for i, b in enumerate(shapes)]
    behavior += [(10 + i, 8, 200 + i, 1, "pv", 1741000000 + i) for i in range(3)]
    _write(spark, folder, "behavior_log", behavior)
    _write(
        spark,
        folder,
        "pair_rules",
        [(1, 1740000000000, "cart_then_buy", "cart", "buy"), (2, 1740000000000, "repeat_view", "pv", "pv")],
    )
    got = sorted(
        (r.rule_name, r.first_seq, r.second_seq) for r in rules.behavior_pair_match(spark, folder).collect()
    )
    assert got == [
        ("cart_then_buy", 1, 3), ("cart_then_buy", 2, 3), ("cart_then_buy", 5, 6),
        ("repeat_view", 10, 11), ("repeat_view", 11, 12),
    ]


def test_region_page_views_counts_regions_as_given(spark, tmp_path):
    folder = str(tmp_path)
    rows = [
        (1510365660000, "ShangHai", "U0010"),
        (1510365660000, "BeiJing", "U1001"),
        (1510366200000, "BeiJing", "U2032"),
        (1510366260000, "BeiJing", "U1100"),
        (1510373400000, "ShangHai", "U0011"),
        (1510373400000, None, "U0012"),
        (None, "BeiJing", "U0013"),
    ]
    _write(spark, folder, "page_access", rows)
    got = sorted(
        ((r.window_start.timestamp() * 1000, r.region, r.pv) for r in page_views.region_page_views(spark, folder).collect()),
        key=repr,
    )
    assert got == sorted(
        [
            (1510365600000, "ShangHai", 1),
            (1510365600000, "BeiJing", 1),
            (1510366200000, "BeiJing", 2),
            (1510373400000, "ShangHai", 1),
            (1510373400000, None, 0),
        ],
        key=repr,
    )


def test_empty_input_gives_empty_results(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, "behavior_log", [])
    _write(spark, folder, "biz_logs", [])
    assert hot_items.hot_items(spark, folder).count() == 0
    assert biz_logs.rolling_fold_checksum(spark, folder).count() == 0
