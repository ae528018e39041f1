"""Column names and explicit schemas for every table the library reads or writes.

Schemas are never inferred: inference would parse the station id ``01101010`` as a number.
Timestamps are in local time, without a time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Gases are in ppm, spm in mg/m3 and pm25 in ug/m3.
POLLUTANTS = (
    "so2",
    "no",
    "no2",
    "nox",
    "co",
    "ox",
    "nmhc",
    "ch4",
    "thc",
    "spm",
    "pm25",
)
# Pressure, wind direction in degrees (-1 means missing), wind speed, temperature and humidity.
WEATHER = ("sp", "wd", "ws", "temp", "hum")
MEASURES = POLLUTANTS + WEATHER

# Measures without a guideline. They are labelled relative to their own station's history.
RELATIVE_MEASURES = ("no", "nox", "nmhc", "ch4", "thc", "sp", "ws", "temp", "hum")
# Measures that get a severity label, in the order of the label columns.
LABELLED_MEASURES = ("pm25", *(name for name in MEASURES if name not in ("pm25", "wd")))

READING_KEY = ("stationid", "obsdate")
ADDRESS_FIELDS = ("prefecture", "city", "street", "pincode")


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the named columns of ``schema`` (all by default) to their types, to compose schemas."""
    return {name: schema[name].dataType for name in names or schema.names}


OBSERVATIONS = table(
    stationid=TEXT, obsdate=TIMESTAMP_NTZ, **dict.fromkeys(MEASURES, DOUBLE)
)
ARCHIVE = table(**get_column_types(OBSERVATIONS), source=TEXT)
FEED = table(
    message_id=LONG, received_at=TIMESTAMP_NTZ, **get_column_types(OBSERVATIONS)
)
OBSERVATION_CELLS = table(
    record_no=LONG,
    **dict.fromkeys(("obsdate", "stationid", "remark", *WEATHER, *POLLUTANTS), TEXT),
)

STATION_LIST = table(stationid=TEXT, stationname=TEXT, address=TEXT, geolocation=TEXT)
STATION_FILES = table(file_name=TEXT, content=TEXT)
STATIONS = table(
    stationid=TEXT,
    stationname=TEXT,
    prefecture_en=TEXT,
    city_en=TEXT,
    street_en=TEXT,
    pincode=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
)
STATION_ATTRIBUTES = tuple(STATIONS.names[1:])
PLACES = table(place_id=LONG, lat=DOUBLE, lon=DOUBLE, address=MapType(TEXT, TEXT))
GEOCACHE = table(lat=DOUBLE, lon=DOUBLE, **dict.fromkeys(ADDRESS_FIELDS, TEXT))

HOLIDAYS = table(date=DATE, holiday_name=TEXT)
HOLIDAY_RULES = table(
    rule_id=LONG,
    holiday_name=TEXT,
    kind=TEXT,
    month_no=INT,
    day_no=INT,
    base_day=DOUBLE,
    first_year=INT,
    last_year=INT,
)

CALENDAR_FIELDS = table(
    date=DATE,
    year=INT,
    hour=INT,
    month_name=TEXT,
    weekday_name=TEXT,
    dow=INT,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
    time_of_day=TEXT,
    is_peak_hour=BOOLEAN,
)
CALENDAR_NAMES = ("tid", "sid", "dayType", "workType", "tHT")
LABELS = tuple(f"{name}_label" for name in LABELLED_MEASURES)

BASE_FEATURES = table(
    **get_column_types(OBSERVATIONS),
    **get_column_types(STATIONS, *STATION_ATTRIBUTES),
    **get_column_types(CALENDAR_FIELDS),
    co_roll8h=DOUBLE,
    pm25_daily_mean=DOUBLE,
    no2_daily_mean=DOUBLE,
)
FEATURED = table(
    **get_column_types(BASE_FEATURES),
    **dict.fromkeys((*CALENDAR_NAMES, "wd_dir", *LABELS), TEXT),
)
