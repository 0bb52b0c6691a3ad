"""The eight raw feeds of the racing results service.

Each feed lands as a folder of files: JSON lines, multi-line JSON (one array per
file) or CSV. A ``FeedSpec`` says how to read one feed and how its bronze table
is shaped: type hints that override inference, renames to snake case, dropped
columns, and the few derived columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# The two-character text the source writes for a missing value.
MISSING_MARKER = "\\N"

JSON_LINES = "json_lines"
JSON_ARRAY = "json_array"
CSV_HEADER = "csv_header"
CSV_POSITIONAL = "csv_positional"


@dataclass(frozen=True)
class FeedSpec:
    name: str                        # feed and bronze table name
    fmt: str                         # one of the four formats above
    hints: dict[str, str] = field(default_factory=dict)      # source field -> SQL type
    infer_types: bool = True         # False: unhinted JSON fields stay text
    fixed_schema: str | None = None  # positional CSV: the full schema, in order
    casts: dict[str, str] = field(default_factory=dict)      # explicit casts after reading
    renames: dict[str, str] = field(default_factory=dict)    # source name -> bronze name
    drops: tuple[str, ...] = ()      # source columns left out of bronze
    raw_schema: str = ""             # the feed's columns as delivered (DDL)

    @property
    def extension(self) -> str:
        return ".csv" if self.fmt in (CSV_HEADER, CSV_POSITIONAL) else ".json"

    @property
    def raw_struct(self) -> StructType:
        return StructType.fromDDL(self.raw_schema)

    @property
    def feed_columns(self) -> list[str]:
        """Column names of the raw layout (read from the DDL text, no session needed)."""
        names, depth, start = [], 0, 0
        text = self.raw_schema + ","
        for i, ch in enumerate(text):
            if ch == "<":
                depth += 1
            elif ch == ">":
                depth -= 1
            elif ch == "," and depth == 0:
                names.append(text[start:i].strip().split()[0].strip("`"))
                start = i + 1
        return names


DRIVERS = FeedSpec(
    name="drivers", fmt=JSON_LINES,
    hints={"number": "int"},
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    drops=("url",),
    raw_schema=("driverId bigint, driverRef string, number string, code string, "
                "name struct<forename:string,surname:string>, dob string, "
                "nationality string, url string"),
)

CIRCUITS = FeedSpec(
    name="circuits", fmt=CSV_HEADER,
    casts={"circuitId": "int", "lat": "double", "lng": "double", "alt": "int"},
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
    drops=("url",),
    raw_schema=("circuitId bigint, circuitRef string, name string, location string, "
                "country string, lat string, lng string, alt string, url string"),
)

RACES = FeedSpec(
    name="races", fmt=CSV_HEADER,
    # A clean time-of-day column would otherwise not stay text.
    hints={"time": "string"},
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    drops=("url",),
    raw_schema=("raceId bigint, year int, round int, circuitId bigint, name string, "
                "date string, time string, url string"),
)

CONSTRUCTORS = FeedSpec(
    name="constructors", fmt=JSON_LINES,
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    drops=("url",),
    raw_schema=("constructorId bigint, constructorRef string, name string, "
                "nationality string, url string"),
)

RESULTS = FeedSpec(
    name="results", fmt=JSON_LINES,
    hints={"fastestLap": "int", "fastestLapSpeed": "double", "fastestLapTime": "string",
           "milliseconds": "int", "rank": "int"},
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapSpeed": "fastest_lap_speed", "fastestLapTime": "fastest_lap_time"},
    drops=("statusId",),
    raw_schema=("resultId bigint, raceId bigint, driverId bigint, constructorId bigint, "
                "number string, grid int, position string, positionText string, "
                "positionOrder int, points double, laps int, time string, "
                "milliseconds string, fastestLap string, rank string, "
                "fastestLapTime string, fastestLapSpeed string, statusId bigint"),
)

PIT_STOPS = FeedSpec(
    name="pit_stops", fmt=JSON_ARRAY,
    hints={"duration": "double", "time": "timestamp"},
    renames={"raceId": "race_id", "driverId": "driver_id"},
    raw_schema=("raceId bigint, driverId bigint, stop int, lap int, time string, "
                "duration string, milliseconds bigint"),
)

LAP_TIMES = FeedSpec(
    name="lap_times", fmt=CSV_POSITIONAL,
    fixed_schema=("raceId int, driverId int, lap int, position int, time string, "
                  "milliseconds double"),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    raw_schema=("raceId bigint, driverId bigint, lap int, position int, time string, "
                "milliseconds double"),
)

QUALIFYING = FeedSpec(
    name="qualifying", fmt=JSON_ARRAY,
    hints={"qualifyId": "int", "raceId": "int", "driverId": "int", "constructorId": "int",
           "number": "int", "position": "int"},
    infer_types=False,
    renames={"qualifyId": "qualifying_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id"},
    raw_schema=("qualifyId bigint, raceId bigint, driverId bigint, constructorId bigint, "
                "number int, position int, q1 string, q2 string, q3 string"),
)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (
    CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)}

# Lineage columns every landed row carries: the landing file and when it landed.
SOURCE_FILE = "src_file"
LANDED_AT = "landed_at"
