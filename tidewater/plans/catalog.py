"""Every job of the library by name, each a function of ``(spark, base_dir)``.

``base_dir`` is the folder holding the stored tables as ``<name>.parquet``.
The command line runner and the tests look jobs up here.
"""

from __future__ import annotations

from tidewater.plans import basic, io, lateness, reports, running, streams, topn, udfs, windows

JOBS = {
    "window_top_n": topn.window_top_n,
    "alert_top_sensors": topn.alert_top_sensors,
    "ingest_reading_lines": basic.ingest_reading_lines,
    "ingest_number_lines": basic.ingest_number_lines,
    "map_project": basic.map_project,
    "filter_equals": basic.filter_equals,
    "flatmap_conditional": basic.flatmap_conditional,
    "flatmap_tokenize": basic.flatmap_tokenize,
    "word_count": basic.word_count,
    "split_by_filter": basic.split_by_filter,
    "route_side_outputs": basic.route_side_outputs,
    "threshold_alerts": basic.threshold_alerts,
    "partition_by_key": basic.partition_by_key,
    "partition_custom": basic.partition_custom,
    "partition_random": basic.partition_random,
    "partition_rebalance": basic.partition_rebalance,
    "union_all": basic.union_all,
    "connect_comap": basic.connect_comap,
    "join_streams_inner": basic.join_streams_inner,
    "broadcast_lookup": basic.broadcast_lookup,
    "valve_ack_summary": basic.valve_ack_summary,
    "unacked_commands": basic.unacked_commands,
    "running_min": running.running_min,
    "running_max": running.running_max,
    "running_max_by": running.running_max_by,
    "running_reduce": running.running_reduce,
    "running_sum": running.running_sum,
    "running_avg": running.running_avg,
    "jump_alerts": running.jump_alerts,
    "jump_alerts_ttl": running.jump_alerts_ttl,
    "running_histogram": running.running_histogram,
    "running_top_values": running.running_top_values,
    "window_global_trigger": running.window_global_trigger,
    "window_count_tumbling": running.window_count_tumbling,
    "window_count_sliding": running.window_count_sliding,
    "timer_inactivity": running.timer_inactivity,
    "running_word_count": running.running_word_count,
    "window_tumbling_event": windows.window_tumbling_event,
    "window_sliding_event": windows.window_sliding_event,
    "window_all": windows.window_all,
    "window_tumbling_arrival": windows.window_tumbling_arrival,
    "window_sliding_arrival": windows.window_sliding_arrival,
    "window_reduce": windows.window_reduce,
    "window_aggregate": windows.window_aggregate,
    "window_process": windows.window_process,
    "window_aggregate_bounds": windows.window_aggregate_bounds,
    "site_window_levels": windows.site_window_levels,
    "window_session": windows.window_session,
    "window_session_dynamic": windows.window_session_dynamic,
    "watermark_trace": lateness.watermark_trace,
    "watermark_monotonic": lateness.watermark_monotonic,
    "watermark_bounded": lateness.watermark_bounded,
    "late_readings_audit": lateness.late_readings_audit,
    "late_side_output": lateness.late_side_output,
    "allowed_lateness": lateness.allowed_lateness,
    "timer_arrival_time": lateness.timer_arrival_time,
    "timer_event_time": lateness.timer_event_time,
    "watermark_idle_sources": lateness.watermark_idle_sources,
    "parity_windows_late_data": lateness.parity_windows_late_data,
    "udf_scalar": udfs.udf_scalar,
    "udtf_flatmap": udfs.udtf_flatmap,
    "udf_partition_lifecycle": udfs.udf_partition_lifecycle,
    "udaf_accumulator": udfs.udaf_accumulator,
    "keyed_process": udfs.keyed_process,
    "sink_bucketed_files": io.sink_bucketed_files,
    "sink_labelled_text": io.sink_labelled_text,
    "sink_rolling_files": io.sink_rolling_files,
    "sink_kafka": io.sink_kafka,
    "sink_kafka_keyed": io.sink_kafka_keyed,
    "src_kafka": io.src_kafka,
    "ingest_feed_messages": io.ingest_feed_messages,
    "feed_to_hourly_files": io.feed_to_hourly_files,
    "jump_alerts_to_kafka": io.jump_alerts_to_kafka,
    "window_top_n_stream": io.window_top_n_stream,
    "parity_late_rows": lateness.parity_late_rows,
    "arrival_delay_profile": lateness.arrival_delay_profile,
    "unregistered_sensors": basic.unregistered_sensors,
    "valve_level_response": basic.valve_level_response,
    "feed_readings_once": streams.feed_readings_once,
    "sustained_alarms": streams.sustained_alarms,
    "hourly_level_table": streams.hourly_level_table,
    "readings_to_rolled_files": streams.readings_to_rolled_files,
    "sessions_event_time": streams.sessions_event_time,
    "keyed_process_stream": streams.keyed_process_stream,
    "stream_batch_parity": streams.stream_batch_parity,
    "valve_command_status": streams.valve_command_status,
    "daily_level_report": reports.daily_level_report,
    "site_flood_periods": reports.site_flood_periods,
    "outlier_readings": reports.outlier_readings,
    "level_forecast": reports.level_forecast,
}
