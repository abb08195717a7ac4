"""Each job's output schema, which downstream consumers can rely on."""

RESULT_COLUMNS = {
    "create_schema_tables": """table_name string, column_name string, column_position int,
        row_count bigint, null_count bigint""",
    "split_dump_blocks": """dump_id bigint, start_line bigint, table_name string, line_count bigint,
        end_line bigint""",
    "load_delimited_tables": """table_name string, highway_num bigint, length decimal(4,1),
        speed_limit int, exit_num bigint, description string, mile_marker decimal(4,1),
        exit_city string, exit_state string, is_exit_open boolean, highway_num1 bigint,
        exit_num1 bigint, highway_num2 bigint, exit_num2 bigint, camera_id bigint,
        is_camera_working boolean, owner_state string, owner_license_id string, name string,
        address string, start_date date, expiration_date date, speeding_violations int, fine int,
        vehicle_state string, vehicle_license_plate string, year int, color string,
        photo_timestamp timestamp_ntz""",
    "load_dumps_strict": """dump_id bigint, start_line bigint, table_name string, line_count bigint,
        status string, rows_loaded bigint""",
    "load_dumps_with_quarantine": """dump_id bigint, line_no bigint, table_name string,
        verdict string""",
    "export_delimited_tables": "table_name string, line_text string",
    "check_column_types": """dump_id bigint, line_no bigint, table_name string, column_name string,
        raw_value string, problem string""",
    "check_primary_keys": "table_name string, key_text string, problem string, row_count bigint",
    "check_foreign_keys": "constraint_name string, key_1 string, key_2 string, row_count bigint",
    "audit_implausible_values": """rule_name string, rows_checked bigint, rows_failed bigint,
        rows_skipped bigint""",
    "camera_photo_report": """camera_id bigint, highway_num bigint, mile_marker decimal(4,1),
        photo_count bigint, status int, message string""",
    "open_all_exits": "highway_num bigint, exits_opened bigint, message string",
    "open_exits_snapshot": """highway_num bigint, exit_num bigint, description string,
        mile_marker decimal(4,1), exit_city string, exit_state string, is_exit_open boolean""",
    "assess_speeding_fines": "max_fine_total bigint, total_fines bigint, message string",
    "capped_fine_total_sql": "call_id bigint, max_fine_total bigint, total_fines bigint",
    "run_service_calls": "call_id bigint, call_kind string, result bigint",
    "photos_by_camera": """camera_id bigint, vehicle_state string, vehicle_license_plate string,
        photo_timestamp timestamp_ntz""",
    "camera_by_id": """camera_id bigint, highway_num bigint, mile_marker decimal(4,1),
        is_camera_working boolean""",
    "photo_counts": "camera_id bigint, photo_count bigint",
    "highway_by_number": "highway_num bigint, length decimal(4,1), speed_limit int",
    "closed_exits": """highway_num bigint, exit_num bigint, description string,
        mile_marker decimal(4,1), exit_city string, exit_state string, is_exit_open boolean""",
    "closed_exit_counts": "highway_num bigint, closed_count bigint",
    "capped_fine_total": "max_fine_total bigint, total_fines bigint",
    "locate_photos": """camera_id bigint, vehicle_state string, vehicle_license_plate string,
        photo_timestamp timestamp_ntz, highway_num bigint, mile_marker decimal(4,1),
        photo_date date""",
    "distances_and_intervals": """highway_num bigint, vehicle_state string,
        vehicle_license_plate string, dist_between_camera_mile_markers decimal(5,1),
        photo_interval_in_hours double""",
    "speeding_violations": """first_camera_id bigint, first_timestamp timestamp_ntz,
        second_camera_id bigint, second_timestamp timestamp_ntz, highway_num bigint,
        vehicle_state string, vehicle_license_plate string, miles decimal(5,1),
        elapsed_hours double, average_mph double, speed_limit int, owner_state string,
        owner_license_id string""",
    "owner_violation_fines": """owner_state string, owner_license_id string,
        speeding_violations bigint, fine bigint""",
    "apply_fines_snapshot": """owner_state string, owner_license_id string, name string,
        address string, start_date date, expiration_date date, speeding_violations int, fine int""",
    "violations_by_owner_at_time": """owner_state string, owner_license_id string,
        speeding_violations bigint, fine bigint""",
    "highway_speeding_summary": """highway_num bigint, speed_limit int, vehicles_seen bigint,
        vehicles_speeding bigint, violations bigint, speeding_share double, top_mph double""",
    "cloned_plate_suspects": """vehicle_state string, vehicle_license_plate string,
        impossible_pairs bigint, simultaneous_pairs bigint, highway_count bigint,
        first_seen timestamp_ntz""",
    "violation_audit_sample": """first_camera_id bigint, first_timestamp timestamp_ntz,
        second_camera_id bigint, second_timestamp timestamp_ntz, highway_num bigint,
        highway_violations bigint, sample_weight double""",
    "fines_descending": "sort_position bigint, fine int",
    "fines_within_cap": """owner_state string, owner_license_id string, fine int,
        max_fine_total bigint, is_counted boolean, running_total bigint""",
    "capped_fines_by_state": """owner_state string, max_fine_total bigint, total_fines bigint,
        fines_counted bigint, fines_passed_over bigint""",
    "stale_fines_audit": """owner_state string, owner_license_id string, stored_violations int,
        stored_fine int, due_violations bigint, due_fine bigint, finding string""",
    "fine_revenue_cube": """grain string, owner_state string, tier int, offenders bigint,
        violations bigint, total_fines bigint""",
    "speed_margin_what_if": """margin_mph int, violations bigint, offenders bigint,
        total_fines bigint""",
    "fines_without_broken_cameras": """owner_state string, owner_license_id string,
        all_violations bigint, sound_violations bigint, all_fine bigint, sound_fine bigint""",
    "top_offenders_per_state": """owner_state string, state_rank int, owner_license_id string,
        name string, speeding_violations bigint, vehicle_count bigint, state_share double""",
    "repeat_offender_streaks": """owner_state string, owner_license_id string, first_date date,
        last_date date, streak_days int, violations bigint""",
    "owner_fine_statements": """owner_state string, owner_license_id string, name string,
        address string, speeding_violations bigint, fine bigint,
        vehicle_lines array<struct<vehicle_state:string,vehicle_license_plate:string,
        violations:bigint,last_violation_date:date>>""",
    "merge_photo_feed": "upload_id bigint, verdict string",
    "reassess_fines_after_feed": """owner_state string, owner_license_id string,
        old_violations bigint, new_violations bigint, old_fine bigint, new_fine bigint""",
    "feed_delay_report": """camera_id bigint, uploads bigint, redeliveries bigint,
        late_uploads bigint, future_uploads bigint, out_of_order bigint,
        max_delay_seconds double""",
    "merge_vehicle_changes": """vehicle_state string, vehicle_license_plate string,
        owner_state string, owner_license_id string, year int, color string,
        last_change_id bigint""",
    "vehicle_ownership_history": """vehicle_state string, vehicle_license_plate string,
        period_no int, owner_state string, owner_license_id string, valid_from timestamp_ntz,
        valid_to timestamp_ntz""",
    "run_enforcement_cycle": """owner_state string, owner_license_id string,
        speeding_violations bigint, fine bigint, photo_count bigint""",
    "purge_expired_photos": """camera_id bigint, vehicle_state string, vehicle_license_plate string,
        photo_timestamp timestamp_ntz, kept_as string""",
    "expired_license_sightings": """owner_state string, owner_license_id string,
        expiration_date date, photo_count bigint, vehicle_count bigint, first_seen timestamp_ntz,
        last_seen timestamp_ntz""",
    "match_misread_plates": """vehicle_state string, vehicle_license_plate string,
        photo_count bigint, candidate_count bigint, best_plate string""",
    "convoy_pairs": """state_a string, plate_a string, state_b string, plate_b string,
        meetings bigint, camera_count bigint""",
    "linked_owner_groups": """owner_state string, owner_license_id string, group_state string,
        group_license_id string, group_size bigint, group_fines bigint""",
    "vehicle_trips": """vehicle_state string, vehicle_license_plate string, trip_no int,
        start_time timestamp_ntz, end_time timestamp_ntz, first_camera_id bigint,
        last_camera_id bigint, photo_count bigint, observed_miles decimal(18,1)""",
    "origin_destination_matrix": """origin_camera_id bigint, destination_camera_id bigint,
        trip_count bigint, vehicle_count bigint, mean_seconds double""",
    "highway_transfers": """from_highway_num bigint, to_highway_num bigint, transfers bigint,
        vehicle_count bigint, has_interchange boolean""",
    "frequent_camera_routes": """route string, route_length int, vehicle_count bigint,
        occurrences bigint""",
    "traffic_rollup": """grain string, highway_num bigint, camera_id bigint, photo_date date,
        photo_count bigint, unread_count bigint, vehicle_count bigint""",
    "segment_speed_percentiles": """from_camera_id bigint, to_camera_id bigint, highway_num bigint,
        leg_count bigint, median_mph double, p85_mph double""",
    "congestion_episodes": """highway_num bigint, start_hour timestamp_ntz, end_hour timestamp_ntz,
        leg_count bigint, mean_mph double""",
    "camera_peak_hour": """camera_id bigint, peak_start timestamp_ntz, peak_photos bigint,
        photo_count bigint""",
    "camera_outages": """camera_id bigint, silent_from timestamp_ntz, silent_until timestamp_ntz,
        highway_num bigint, other_photos bigint, is_camera_working boolean""",
    "camera_miss_rates": """camera_id bigint, is_camera_working boolean, plates_read bigint,
        missed_legs bigint, miss_rate double""",
    "camera_volume_anomalies": """camera_id bigint, photo_date date, photo_count bigint,
        usual_count double, spread double, direction string""",
    "camera_coverage_gaps": """highway_num bigint, working_cameras bigint, gap_start decimal(4,1),
        gap_end decimal(4,1), gap_miles decimal(5,1)""",
    "camera_repair_plan": """pick_no int, camera_id bigint, vehicles_added bigint,
        total_added bigint""",
    "closed_exits_by_highway": """highway_num bigint, exit_count bigint, closed_count bigint,
        unknown_count bigint, closed_exit_nums array<bigint>""",
    "closed_exit_detours": """highway_num bigint, exit_num bigint, mile_marker decimal(4,1),
        detour_exit_num bigint, detour_miles decimal(5,1)""",
    "closed_exit_stretches": """highway_num bigint, first_exit_num bigint, last_exit_num bigint,
        exit_count bigint, start_marker decimal(4,1), end_marker decimal(4,1)""",
    "traffic_past_closed_exits": """highway_num bigint, exit_num bigint, passing_legs bigint,
        vehicle_count bigint""",
    "highway_components": "highway_num bigint, component_id bigint, component_size bigint",
    "shortest_miles_from_hub": """highway_num bigint, exit_num bigint, hub_highway_num bigint,
        miles decimal(12,1)""",
    "critical_highway_links": "highway_a bigint, highway_b bigint, highways_cut_off bigint",
    "camera_flow_rank": "camera_id bigint, flow_rank double",
    "approx_distinct_vehicles": """highway_num bigint, photo_date date, photo_count bigint,
        day_vehicles bigint, week_vehicles bigint""",
    "approx_speed_quantiles": """highway_num bigint, hour_of_day int, leg_count bigint,
        p50_mph double, p85_mph double, p95_mph double""",
    "approx_frequent_vehicles": """highway_num bigint, vehicle_state string,
        vehicle_license_plate string, highway_photos bigint, estimated_photos bigint""",
    "approx_highway_overlap": """highway_a bigint, highway_b bigint, either_vehicles bigint,
        shared_vehicles bigint""",
    "approx_registry_screen": """vehicle_state string, vehicle_license_plate string,
        upload_count bigint""",
    "stream_photo_ingest": """camera_id bigint, photo_timestamp timestamp_ntz, vehicle_state string,
        vehicle_license_plate string, upload_id bigint, received_at timestamp_ntz""",
    "stream_exit_reopenings": """highway_num bigint, exit_num bigint, opened_by_call_id bigint,
        opened_at timestamp_ntz""",
    "stream_camera_photo_counts": """camera_id bigint, highway_num bigint, mile_marker decimal(4,1),
        photo_count bigint, unread_count bigint, last_photo_at timestamp_ntz""",
    "stream_highway_volume": """highway_num bigint, window_start timestamp_ntz,
        window_end timestamp_ntz, photo_count bigint""",
    "stream_vehicle_sessions": """vehicle_state string, vehicle_license_plate string,
        highway_num bigint, session_start timestamp_ntz, session_end timestamp_ntz,
        photo_count bigint""",
    "stream_fined_vehicle_watch": """vehicle_state string, vehicle_license_plate string,
        owner_state string, owner_license_id string, fine int, last_seen timestamp_ntz,
        camera_id bigint, highway_num bigint, mile_marker decimal(4,1)""",
    "stream_speeding_alerts": """vehicle_state string, vehicle_license_plate string,
        first_camera_id bigint, first_timestamp timestamp_ntz, second_camera_id bigint,
        second_timestamp timestamp_ntz, highway_num bigint, average_mph double""",
    "stream_owner_fines": """owner_state string, owner_license_id string,
        speeding_violations bigint, fine bigint""",
    "travel_time_model": """from_camera_id bigint, from_timestamp timestamp_ntz,
        to_camera_id bigint, actual_seconds double, predicted_seconds double""",
    "highway_volume_forecast": """highway_num bigint, hour_start timestamp_ntz,
        actual_photos bigint, forecast_photos double""",
    "speeding_risk_model": """vehicle_state string, vehicle_license_plate string,
        sped_later boolean, risk double""",
    "camera_fault_model": "camera_id bigint, is_camera_working boolean, fault_probability double",
    "next_camera_model": """camera_id bigint, photo_timestamp timestamp_ntz, next_camera_id bigint,
        predicted_camera_id bigint""",
    "driver_segments": """vehicle_state string, vehicle_license_plate string, photo_count bigint,
        segment int, distance double""",
}
