"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

GENRE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
COMPANY = GENRE

# Raw page responses of the daily listing, one row per stored response.
LISTING_PAGES = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# One day's flattened listing, in page then array order.
LISTING_SNAPSHOT = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("complete", T.BooleanType()),
])

# Bronze listing: one row per listing element per load; (_load_id, _pos) give load order.
BRONZE_LISTING = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("_load_id", T.LongType()),
    T.StructField("_pos", T.IntegerType()),
])

# Silver listing: one row per film and day, labelled by global rating quartile.
SILVER_LISTING = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.IntegerType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("rating_category", T.StringType()),
    T.StructField("date", T.StringType()),
])

# Answers of the detail service: one row per film and run that asked for it.
FETCH_LOG = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# Day-over-day changes of each film's rating and votes.
RATING_CHANGES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("prev_date", T.StringType()),
    T.StructField("vote_average_change", T.DoubleType()),
    T.StructField("vote_count_change", T.LongType()),
])

# Silver rows per day and rating, from which the quartiles of all days are read.
RATING_COUNTS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("rows", T.LongType()),
])

# One row per listed film, for exploration and model training.
FILM_MART = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.IntegerType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("rating_category", T.StringType()),
    T.StructField("first_date", T.StringType()),
    T.StructField("last_date", T.StringType()),
    T.StructField("days_listed", T.IntegerType()),
    T.StructField("runs", T.IntegerType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("budget", T.LongType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
    T.StructField("countries", T.ArrayType(T.StringType())),
    T.StructField("available_on_platform", T.BooleanType()),
])

# Landed detail documents: one row per landed file.
DETAIL_DOCS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# Bronze details: the projected detail document of each film.
BRONZE_DETAILS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("budget", T.LongType()),
    T.StructField("genres", T.ArrayType(GENRE)),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("homepage", T.StringType()),
    T.StructField("origin_countries", T.ArrayType(T.StringType())),
    T.StructField("original_language", T.StringType()),
    T.StructField("production_companies", T.ArrayType(COMPANY)),
    T.StructField("release_date", T.StringType()),
])

# Silver details: cleaned and enriched film details.
SILVER_DETAILS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("budget", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("homepage", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("release_date", T.TimestampNTZType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
    T.StructField("origin_countries", T.StringType()),
    T.StructField("available_on_platform", T.BooleanType()),
])

# Quarantined detail files with the reason they cannot be loaded.
DETAIL_REJECTS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("reason", T.StringType())])

ID_LEDGER = T.StructType([T.StructField("movie_id", T.LongType())])

COUNTRY_CODES = T.StructType([
    T.StructField("iso2", T.StringType()),
    T.StructField("country_common", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

LANGUAGE_CODES = T.StructType([
    T.StructField("ISO_code", T.StringType()),
    T.StructField("Language", T.StringType()),
])

GENRE_NAMES = T.StructType([
    T.StructField("genre_id", T.LongType()),
    T.StructField("genre_name", T.StringType()),
])

DIM_COUNTRIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("origin_countries", T.StringType()),
    T.StructField("country_common", T.StringType()),
])

DIM_LANGUAGES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("Language", T.StringType()),
])

DIM_GENRES = GENRE_NAMES

MOVIE_COUNTRY_BRIDGE = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_common", T.StringType()),
])

# Stored tables by name, for readers that take a folder of tables.
TABLES = {
    "listing_pages": LISTING_PAGES,
    "listing_history": BRONZE_LISTING,
    "detail_docs": DETAIL_DOCS,
    "detail_history": BRONZE_DETAILS,
    "id_ledger": ID_LEDGER,
    "country_codes": COUNTRY_CODES,
    "language_codes": LANGUAGE_CODES,
    "genre_names": GENRE_NAMES,
}
