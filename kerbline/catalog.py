"""Registry of reports that run on a folder of the standard tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbline.learning.place_forecast import popular_place_forecast
from kerbline.learning.rhythms import cell_rhythm_clusters
from kerbline.learning.stands import pickup_stand_centres
from kerbline.learning.terminal_forecasts import (
    busiest_terminal_forecast,
    terminal_demand_forecast,
)
from kerbline.learning.trip_duration import trip_duration_model
from kerbline.plans.airport.hindsight import busiest_terminal_hindsight
from kerbline.plans.airport.hourly import (
    busiest_terminal,
    terminal_hourly_counts,
    terminal_hourly_taxis,
)
from kerbline.plans.airport.journeys import (
    terminal_shared_rides,
    terminal_top_destinations,
    terminal_travel_times,
)
from kerbline.plans.airport.timetable import (
    bus_daily_coverage,
    terminal_daily_profile,
    terminal_hourly_trend,
)
from kerbline.plans.airport.turnaround import terminal_taxi_turnaround
from kerbline.plans.cells.areas import area_daily_rides
from kerbline.plans.cells.custom_reports import (
    corridor_cell_load,
    window_apply,
    window_reduce,
)
from kerbline.plans.cells.daily_tables import approx_cell_taxis, cell_counts_daily_merge
from kerbline.plans.cells.demand import (
    cell_demand_surges,
    cell_net_flow,
    grid_heatmap_levels,
)
from kerbline.plans.cells.tagging import (
    event_cell_tagging,
    geofence_filter,
    nearest_place,
    place_tagging,
    terminal_filter,
)
from kerbline.plans.feed.ingest import ride_file_audit, ride_file_ingest
from kerbline.plans.feed.latest_events import ride_event_upsert
from kerbline.plans.feed.quality import event_disorder_profile, ride_feed_quality
from kerbline.plans.feed.reconciliation import file_feed_reconciliation
from kerbline.plans.flows.districts import flow_districts
from kerbline.plans.flows.network import cell_flow_rank, terminal_reach_times
from kerbline.plans.flows.routes import approx_frequent_routes, origin_destination_flows
from kerbline.plans.popularity.backfill import popular_places_backfill
from kerbline.plans.popularity.crowds import (
    hotspot_regions,
    popular_neighbourhoods,
    popular_place_episodes,
)
from kerbline.plans.popularity.places import (
    popular_cells,
    popular_places,
    sliding_cell_counts,
    top_cells_per_window,
)
from kerbline.plans.popularity.sweep import popularity_threshold_sweep
from kerbline.plans.text.counts import (
    running_word_count,
    tokenize,
    top_words_per_source,
    word_count,
)
from kerbline.plans.text.trends import trending_words, vocabulary_growth
from kerbline.plans.trips.reports import (
    approx_trip_time_quantiles,
    ride_trips,
    rides_in_progress,
)
from kerbline.plans.trips.shifts import taxi_shifts
from kerbline.streaming.airport import (
    stream_busiest_place_per_site,
    stream_busiest_terminal,
    stream_busiest_terminal_revised,
    stream_terminal_hourly_counts,
)
from kerbline.streaming.cleansing import (
    stream_late_events,
    stream_ride_cleansing,
    stream_ride_dedup,
)
from kerbline.streaming.closed_windows import (
    stream_window_all_reduce,
    stream_window_apply,
    stream_window_reduce,
)
from kerbline.streaming.duration_learning import stream_trip_duration_learning
from kerbline.streaming.popularity import (
    stream_cell_sessions,
    stream_free_taxis,
    stream_popular_places,
)
from kerbline.streaming.trips import stream_overdue_rides, stream_ride_trips
from kerbline.streaming.words import (
    stream_approx_frequent_words,
    stream_approx_vocabulary,
    stream_popular_words,
    stream_running_word_count,
    stream_word_count,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        popular_places_backfill,
        popular_place_episodes,
        popular_neighbourhoods,
        hotspot_regions,
        popular_places,
        popular_cells,
        sliding_cell_counts,
        top_cells_per_window,
        popularity_threshold_sweep,
        busiest_terminal_hindsight,
        terminal_hourly_counts,
        busiest_terminal,
        terminal_hourly_taxis,
        terminal_top_destinations,
        terminal_travel_times,
        terminal_shared_rides,
        terminal_hourly_trend,
        terminal_daily_profile,
        bus_daily_coverage,
        terminal_taxi_turnaround,
        area_daily_rides,
        window_apply,
        window_reduce,
        corridor_cell_load,
        cell_counts_daily_merge,
        approx_cell_taxis,
        cell_net_flow,
        grid_heatmap_levels,
        cell_demand_surges,
        geofence_filter,
        terminal_filter,
        event_cell_tagging,
        place_tagging,
        nearest_place,
        flow_districts,
        cell_flow_rank,
        terminal_reach_times,
        origin_destination_flows,
        approx_frequent_routes,
        ride_trips,
        rides_in_progress,
        taxi_shifts,
        approx_trip_time_quantiles,
        ride_file_ingest,
        ride_file_audit,
        ride_event_upsert,
        ride_feed_quality,
        event_disorder_profile,
        file_feed_reconciliation,
        word_count,
        tokenize,
        running_word_count,
        top_words_per_source,
        vocabulary_growth,
        trending_words,
        stream_terminal_hourly_counts,
        stream_busiest_terminal,
        stream_busiest_terminal_revised,
        stream_busiest_place_per_site,
        stream_late_events,
        stream_ride_dedup,
        stream_ride_cleansing,
        stream_window_apply,
        stream_window_reduce,
        stream_window_all_reduce,
        stream_trip_duration_learning,
        stream_popular_places,
        stream_cell_sessions,
        stream_free_taxis,
        stream_ride_trips,
        stream_overdue_rides,
        stream_word_count,
        stream_running_word_count,
        stream_popular_words,
        stream_approx_vocabulary,
        stream_approx_frequent_words,
        popular_place_forecast,
        cell_rhythm_clusters,
        pickup_stand_centres,
        terminal_demand_forecast,
        busiest_terminal_forecast,
        trip_duration_model,
    )
}
