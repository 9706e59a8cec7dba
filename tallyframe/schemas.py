"""Declared schemas of the input tables and of every published result.

Inputs are read by name and cast to these types, so a file that carries its
columns in another order, in upper case or with extra columns still loads the
same way. Results declare their column order here once, so writers, readers
and tests agree on it.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _schema(spec: str) -> T.StructType:
    """Build a StructType from 'name type, name type, ...', keeping the order.

    Parsed in Python so that the schemas exist before any session starts.
    """
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# The 15 fields an entry carries in a results feed or a delivered CSV file, in
# the order the feed writes them.
ENTRY_FIELDS = (
    "id", "name", "sex", "age", "height", "weight", "team", "noc",
    "games", "year", "season", "city", "sport", "event", "medal",
)

RAW_ENTRIES = _schema(
    "id bigint, name string, sex string, age string, height string, weight string, "
    "team string, noc string, games string, year string, season string, city string, "
    "sport string, event string, medal string, batch_id bigint, loaded_at timestamp"
)

# Columns without which no report can be computed.
REQUIRED_ENTRY_COLUMNS = ("id", "name", "sex", "team", "noc", "year", "sport", "event")

COMMITTEES = _schema("noc string, region string, notes string")
REQUIRED_COMMITTEE_COLUMNS = ("noc",)

MEDAL_CHANGES = _schema(
    "change_id bigint, athlete_id bigint, games string, event string, old_medal string, "
    "new_medal string, decided_at timestamp, reason string"
)
REQUIRED_MEDAL_CHANGE_COLUMNS = ("change_id", "athlete_id", "games", "event", "new_medal", "decided_at")

UPLOAD_BATCHES = _schema("batch_id bigint, file_name string, received_at timestamp, body string")
REQUIRED_UPLOAD_COLUMNS = ("batch_id", "received_at", "body")

EVENT_REGISTER = _schema("event_id bigint, sport string, event string, team_event boolean")
REQUIRED_REGISTER_COLUMNS = ("event_id", "sport", "event")

CLEAN_ENTRIES = _schema(
    "id bigint, name string, sex string, age double, height double, weight double, "
    "team string, noc string, games string, year int, season string, city string, "
    "sport string, event string, medal string, batch_id bigint, loaded_at timestamp, "
    "region_name string, is_medalist int, gold int, silver int, bronze int"
)

PARSED_RECORDS = _schema(
    "batch_id bigint, record_no int, " + ", ".join(f"{f} string" for f in ENTRY_FIELDS)
)

# The six published reports.
MEDAL_TALLY = _schema(
    "year int, region_name string, gold int, silver int, bronze int, total int, rank int"
)
CAREER_SUMMARY = _schema(
    "id bigint, name string, sex string, total_medals int, gold int, silver int, bronze int, "
    "avg_age_at_comp double, first_year int, last_year int, num_appearances bigint"
)
EVENT_PARTICIPATION = _schema(
    "sport string, event string, year int, num_athletes bigint, num_countries bigint, "
    "medals_awarded int, medal_rate double"
)
TOP_COUNTRIES = _schema("region_name string, total_medals_all_time bigint")
GENDER_PARTICIPATION = _schema("year int, sex string, athlete_count bigint")
DOMINANT_SPORT = _schema("region_name string, sport string, total_medals bigint")

# Chart datasets derived from the reports.
LEADER_TRENDS = _schema("year int, region_name string, total bigint")
GENDER_PIVOT = _schema("year int, F bigint, M bigint")
TOP_SPORTS = _schema("sport string, num_athletes bigint")

SHAPES = _schema("report string, rows bigint, columns int")
