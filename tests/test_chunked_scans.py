"""Running jobs give the same rows when every key is split into many chunks.

The chunk width is forced small so each sensor spans dozens of chunks and the
carry between chunks decides most results.
"""

from __future__ import annotations

import duckdb
import pytest

from tests.oracle import assert_matches
from tidewater.plans import running, sql, windows

KEYED = ["running_min", "running_max", "running_max_by", "running_reduce", "running_sum", "running_avg",
         "jump_alerts", "jump_alerts_ttl", "running_histogram", "running_top_values", "window_global_trigger",
         "window_count_tumbling", "window_count_sliding", "timer_inactivity"]


@pytest.fixture(scope="module")
def small_width(sf_small):
    lo, hi = duckdb.connect().execute(f"SELECT min(seq), max(seq) FROM '{sf_small}/readings.parquet'").fetchone()
    return max(1, (hi - lo) // 40)


GLOBAL = ["watermark_trace", "watermark_monotonic", "watermark_bounded", "late_readings_audit",
          "late_side_output", "allowed_lateness", "watermark_idle_sources", "parity_windows_late_data"]
SESSIONS = ["window_session", "window_session_dynamic"]


@pytest.mark.parametrize("name", SESSIONS)
def test_sessions_over_many_chunks(spark, sf_small, small_width, name):
    df = getattr(windows, name)(spark, sf_small, width=small_width)
    assert_matches(df, sf_small, sql.load(name))


def test_word_counts_across_line_blocks(spark, sf_small):
    df = running.running_word_count(spark, sf_small, lines_per_chunk=3)
    assert_matches(df, sf_small, sql.load("running_word_count"))
