"""Message definitions from the public GTFS-Realtime specification, and their ``protobuf`` descriptors."""

from collections.abc import Collection

# Each message's fields as "type name", keyed by field number. A leading "*" marks a repeated field.
MESSAGES = {
    "FeedMessage": {1: "FeedHeader header", 2: "*FeedEntity entity"},
    "FeedHeader": {
        1: "string gtfs_realtime_version",
        2: "Incrementality incrementality",
        3: "uint64 timestamp",
        4: "string feed_version",
    },
    "FeedEntity": {
        1: "string id",
        2: "bool is_deleted",
        3: "TripUpdate trip_update",
        4: "VehiclePosition vehicle",
        5: "Alert alert",
        6: "Shape shape",
        7: "Stop stop",
        8: "TripModifications trip_modifications",
    },
    "TripUpdate": {
        1: "TripDescriptor trip",
        2: "*StopTimeUpdate stop_time_update",
        3: "VehicleDescriptor vehicle",
        4: "uint64 timestamp",
        5: "int32 delay",
        6: "TripProperties trip_properties",
    },
    "StopTimeUpdate": {
        1: "uint32 stop_sequence",
        2: "StopTimeEvent arrival",
        3: "StopTimeEvent departure",
        4: "string stop_id",
        5: "StopRelationship schedule_relationship",
        6: "StopTimeProperties stop_time_properties",
        7: "OccupancyStatus departure_occupancy_status",
    },
    "StopTimeEvent": {
        1: "int32 delay",
        2: "int64 time",
        3: "int32 uncertainty",
        4: "int64 scheduled_time",
    },
    "StopTimeProperties": {
        1: "string assigned_stop_id",
        2: "string stop_headsign",
        3: "DropOffPickupType pickup_type",
        4: "DropOffPickupType drop_off_type",
    },
    "TripProperties": {
        1: "string trip_id",
        2: "string start_date",
        3: "string start_time",
        4: "string shape_id",
        5: "string trip_headsign",
        6: "string trip_short_name",
    },
    "VehiclePosition": {
        1: "TripDescriptor trip",
        2: "Position position",
        3: "uint32 current_stop_sequence",
        4: "VehicleStopStatus current_status",
        5: "uint64 timestamp",
        6: "CongestionLevel congestion_level",
        7: "string stop_id",
        8: "VehicleDescriptor vehicle",
        9: "OccupancyStatus occupancy_status",
        10: "uint32 occupancy_percentage",
        11: "*CarriageDetails multi_carriage_details",
    },
    "CarriageDetails": {
        1: "string id",
        2: "string label",
        3: "OccupancyStatus occupancy_status",
        4: "int32 occupancy_percentage",
        5: "uint32 carriage_sequence",
    },
    "Alert": {
        1: "*TimeRange active_period",
        5: "*EntitySelector informed_entity",
        6: "Cause cause",
        7: "Effect effect",
        8: "TranslatedString url",
        10: "TranslatedString header_text",
        11: "TranslatedString description_text",
        12: "TranslatedString tts_header_text",
        13: "TranslatedString tts_description_text",
        14: "SeverityLevel severity_level",
        15: "TranslatedImage image",
        16: "TranslatedString image_alternative_text",
        17: "TranslatedString cause_detail",
        18: "TranslatedString effect_detail",
    },
    "TimeRange": {1: "uint64 start", 2: "uint64 end"},
    "Position": {
        1: "float latitude",
        2: "float longitude",
        3: "float bearing",
        4: "double odometer",
        5: "float speed",
    },
    "TripDescriptor": {
        1: "string trip_id",
        2: "string start_time",
        3: "string start_date",
        4: "TripRelationship schedule_relationship",
        5: "string route_id",
        6: "uint32 direction_id",
        7: "ModifiedTripSelector modified_trip",
    },
    "ModifiedTripSelector": {
        1: "string modifications_id",
        2: "string affected_trip_id",
        3: "string start_time",
        4: "string start_date",
    },
    "VehicleDescriptor": {
        1: "string id",
        2: "string label",
        3: "string license_plate",
        4: "WheelchairAccessible wheelchair_accessible",
    },
    "EntitySelector": {
        1: "string agency_id",
        2: "string route_id",
        3: "int32 route_type",
        4: "TripDescriptor trip",
        5: "string stop_id",
        6: "uint32 direction_id",
    },
    "TranslatedString": {1: "*Translation translation"},
    "Translation": {1: "string text", 2: "string language"},
    "TranslatedImage": {1: "*LocalizedImage localized_image"},
    "LocalizedImage": {1: "string url", 2: "string media_type", 3: "string language"},
    "Shape": {1: "string shape_id", 2: "string encoded_polyline"},
    "Stop": {
        1: "string stop_id",
        2: "TranslatedString stop_code",
        3: "TranslatedString stop_name",
        4: "TranslatedString tts_stop_name",
        5: "TranslatedString stop_desc",
        6: "float stop_lat",
        7: "float stop_lon",
        8: "string zone_id",
        9: "TranslatedString stop_url",
        11: "string parent_station",
        12: "string stop_timezone",
        13: "WheelchairBoarding wheelchair_boarding",
        14: "string level_id",
        15: "TranslatedString platform_code",
    },
    "TripModifications": {
        1: "*SelectedTrips selected_trips",
        2: "*string start_times",
        3: "*string service_dates",
        4: "*Modification modifications",
    },
    "SelectedTrips": {1: "*string trip_ids", 2: "string shape_id"},
    "Modification": {
        1: "StopSelector start_stop_selector",
        2: "StopSelector end_stop_selector",
        3: "int32 propagated_modification_delay",
        4: "*ReplacementStop replacement_stops",
        5: "string service_alert_id",
        6: "uint64 last_modified_time",
    },
    "StopSelector": {1: "uint32 stop_sequence", 2: "string stop_id"},
    "ReplacementStop": {1: "int32 travel_time_to_stop", 2: "string stop_id"},
}

# Each enum's value names in numeric order, starting at 0. A "-" marks an unused number.
ENUMERATIONS = {
    "Incrementality": "FULL_DATASET DIFFERENTIAL",
    "StopRelationship": "SCHEDULED SKIPPED NO_DATA UNSCHEDULED",
    "TripRelationship": "SCHEDULED ADDED UNSCHEDULED CANCELED - REPLACEMENT DUPLICATED DELETED NEW",
    "DropOffPickupType": "REGULAR NONE PHONE_AGENCY COORDINATE_WITH_DRIVER",
    "VehicleStopStatus": "INCOMING_AT STOPPED_AT IN_TRANSIT_TO",
    "CongestionLevel": "UNKNOWN_CONGESTION_LEVEL RUNNING_SMOOTHLY STOP_AND_GO CONGESTION SEVERE_CONGESTION",
    "OccupancyStatus": """EMPTY MANY_SEATS_AVAILABLE FEW_SEATS_AVAILABLE STANDING_ROOM_ONLY CRUSHED_STANDING_ROOM_ONLY
        FULL NOT_ACCEPTING_PASSENGERS NO_DATA_AVAILABLE NOT_BOARDABLE""",
    "Cause": """- UNKNOWN_CAUSE OTHER_CAUSE TECHNICAL_PROBLEM STRIKE DEMONSTRATION ACCIDENT HOLIDAY WEATHER MAINTENANCE
        CONSTRUCTION POLICE_ACTIVITY MEDICAL_EMERGENCY SPECIAL_EVENT""",
    "Effect": """- NO_SERVICE REDUCED_SERVICE SIGNIFICANT_DELAYS DETOUR ADDITIONAL_SERVICE MODIFIED_SERVICE OTHER_EFFECT
        UNKNOWN_EFFECT STOP_MOVED NO_EFFECT ACCESSIBILITY_ISSUE""",
    "SeverityLevel": "- UNKNOWN_SEVERITY INFO WARNING SEVERE",
    "WheelchairAccessible": "NO_VALUE UNKNOWN WHEELCHAIR_ACCESSIBLE WHEELCHAIR_INACCESSIBLE",
    "WheelchairBoarding": "UNKNOWN AVAILABLE NOT_AVAILABLE",
}


def _collect_path_fields(paths: Collection[str]) -> set[tuple[str, str]]:
    """Return the (message name, field name) pairs along each dotted path, starting from ``FeedMessage``."""
    path_fields = set()
    for path in paths:
        message_name = "FeedMessage"
        for field_name in path.split("."):
            path_fields.add((message_name, field_name))
            [field_spec] = (
                spec
                for spec in MESSAGES[message_name].values()
                if spec.endswith(f" {field_name}")
            )
            message_name = field_spec.lstrip("*").split()[0]
    return path_fields


def build_descriptor_set(field_paths: Collection[str] | None = None) -> bytes:
    """Build a ``protoc --descriptor_set_out`` equivalent with no required fields, limited to ``field_paths`` if given."""
    try:
        from google.protobuf import descriptor_pb2
    except ImportError as error:
        raise ImportError(
            "Decoding binary feeds needs the 'protobuf' package"
        ) from error

    selected_fields = None if field_paths is None else _collect_path_fields(field_paths)
    proto = descriptor_pb2.FileDescriptorProto(
        name="gtfs-realtime.proto", package="transit_realtime", syntax="proto2"
    )
    for enum_name, value_names in ENUMERATIONS.items():
        values = [
            {"name": name, "number": number}
            for number, name in enumerate(value_names.split())
            if name != "-"
        ]
        # Nest each enum in its own message, because value names collide across enums.
        proto.message_type.add(name=enum_name).enum_type.add(name="Value", value=values)
    for message_name, fields in MESSAGES.items():
        message = proto.message_type.add(name=message_name)
        for number, field_spec in fields.items():
            field_type, field_name = field_spec.lstrip("*").split()
            if field_type in MESSAGES:
                type_kwargs = {
                    "type": "TYPE_MESSAGE",
                    "type_name": f".transit_realtime.{field_type}",
                }
            elif field_type in ENUMERATIONS:
                type_kwargs = {
                    "type": "TYPE_ENUM",
                    "type_name": f".transit_realtime.{field_type}.Value",
                }
            else:
                type_kwargs = {"type": f"TYPE_{field_type.upper()}"}
            if selected_fields is None or (message_name, field_name) in selected_fields:
                label = (
                    "LABEL_REPEATED" if field_spec.startswith("*") else "LABEL_OPTIONAL"
                )
                message.field.add(
                    name=field_name, number=number, label=label, **type_kwargs
                )
    return descriptor_pb2.FileDescriptorSet(file=[proto]).SerializeToString()
