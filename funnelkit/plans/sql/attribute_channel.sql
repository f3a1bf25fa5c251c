SELECT source_file, event_type_id, channel FROM bookings
