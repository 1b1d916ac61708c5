"""Declared schemas of the twelve service tables.

Every reader in the library uses these types; a stored table whose columns
or types differ is refused rather than cast (see ``tables.read_table``).
"""

from __future__ import annotations

from pyspark.sql import types as T

CARD = T.StructType(
    [
        T.StructField("card_no", T.LongType()),
        T.StructField("expiry_year", T.IntegerType()),
        T.StructField("expiry_month", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("network", T.StringType()),
    ]
)

AWARD = T.StructType(
    [
        T.StructField("win_id", T.LongType()),
        T.StructField("won_on", T.DateType()),
        T.StructField("award_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("recipient_id", T.LongType()),
    ]
)

STRINGS = T.ArrayType(T.StringType())

SCHEMAS: dict[str, T.StructType] = {
    "countries": T.StructType(
        [
            T.StructField("country_code", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("primary_language", T.StringType()),
            T.StructField("banned_containers", STRINGS),
        ]
    ),
    "plans": T.StructType(
        [
            T.StructField("plan_name", T.StringType()),
            T.StructField("price", T.DecimalType(7, 2)),
            T.StructField("resolution", T.StringType()),
            T.StructField("has_previews", T.BooleanType()),
            T.StructField("has_exclusives", T.BooleanType()),
        ]
    ),
    "cdn_servers": T.StructType(
        [
            T.StructField("server_id", T.StringType()),
            T.StructField("max_capacity", T.IntegerType()),
            T.StructField("total_bandwidth", T.IntegerType()),
            T.StructField("free_bandwidth", T.IntegerType()),
            T.StructField("country_code", T.StringType()),
        ]
    ),
    "films": T.StructType(
        [
            T.StructField("film_id", T.LongType()),
            T.StructField("film_code", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("release_year", T.IntegerType()),
            T.StructField("production_country", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("duration_min", T.IntegerType()),
            T.StructField("is_exclusive", T.BooleanType()),
            T.StructField("is_preview", T.BooleanType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("director_id", T.LongType()),
            T.StructField("genres", STRINGS),
            T.StructField("cast_ids", T.ArrayType(T.LongType())),
            T.StructField("awards", T.ArrayType(AWARD)),
            T.StructField("added_on", T.DateType()),
        ]
    ),
    "media_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("film_id", T.LongType()),
            T.StructField("size_mb", T.IntegerType()),
            T.StructField("container_id", T.StringType()),
            T.StructField("video_codec", T.StringType()),
            T.StructField("audio_codec", T.StringType()),
            T.StructField("resolution", T.StringType()),
            T.StructField("audio_languages", STRINGS),
            T.StructField("subtitle_languages", STRINGS),
            T.StructField("cached_on", STRINGS),
        ]
    ),
    "accounts": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("default_card", T.LongType()),
            T.StructField("cards", T.ArrayType(CARD)),
            T.StructField("signed_up_on", T.DateType()),
        ]
    ),
    "payments": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("paid_on", T.DateType()),
            T.StructField("amount", T.DecimalType(7, 2)),
            T.StructField("card_no", T.LongType()),
            T.StructField("plan_name", T.StringType()),
        ]
    ),
    "sessions": T.StructType(
        [
            T.StructField("session_start", T.TimestampNTZType()),
            T.StructField("device_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("ip", T.StringType()),
            T.StructField("session_end", T.TimestampNTZType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
        ]
    ),
    "playbacks": T.StructType(
        [
            T.StructField("play_start", T.TimestampNTZType()),
            T.StructField("session_start", T.TimestampNTZType()),
            T.StructField("device_id", T.LongType()),
            T.StructField("play_end", T.TimestampNTZType()),
            T.StructField("file_id", T.LongType()),
            T.StructField("server_id", T.StringType()),
            T.StructField("logged_at", T.TimestampType()),
        ]
    ),
    "reviews": T.StructType(
        [
            T.StructField("film_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("body", T.StringType()),
            T.StructField("upvotes", T.IntegerType()),
            T.StructField("downvotes", T.IntegerType()),
            T.StructField("posted_at", T.TimestampNTZType()),
        ]
    ),
    "play_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("session_start", T.TimestampNTZType()),
            T.StructField("device_id", T.LongType()),
            T.StructField("ip", T.StringType()),
            T.StructField("session_end", T.TimestampNTZType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("film_id", T.LongType()),
            T.StructField("play_start", T.TimestampNTZType()),
        ]
    ),
    "purchase_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("default_card", T.LongType()),
            T.StructField("card", CARD),
            T.StructField("plan_name", T.StringType()),
        ]
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# Identifying key of each table, used by the key checks and by snapshot refreshes.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "films": ("film_id",),
    "media_files": ("file_id",),
    "accounts": ("user_id",),
    "payments": ("user_id", "paid_on"),
    "sessions": ("session_start", "device_id"),
    "playbacks": ("play_start", "session_start", "device_id"),
    "reviews": ("film_id", "user_id"),
    "countries": ("country_code",),
    "plans": ("plan_name",),
    "cdn_servers": ("server_id",),
    "play_requests": ("request_id",),
    "purchase_requests": ("request_id",),
}
