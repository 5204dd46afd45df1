"""Table layouts of the two trip models and the zone lookup.

The *snapshot* model is one Parquet delivery of green trips loaded into
``green_taxi_data``. The *history* model is the insert-only monthly load of
yellow and green CSV files into ``nyc_taxi.<service>_tripdata``. The two
models type the same columns differently, so they keep separate layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Snapshot casts: target type per column of green_taxi_data.
# "code" means the text of an integer code ('1', never '1.0').
SNAPSHOT_CASTS: dict[str, str] = {
    "VendorID": "bigint",
    "RatecodeID": "bigint",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "passenger_count": "bigint",
    "store_and_fwd_flag": "string",
    "payment_type": "code",
    "trip_type": "code",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "cbd_congestion_fee": "double",
}

# Snapshot columns that become timestamps without time zone, when present.
SNAPSHOT_TIMESTAMPS: tuple[str, ...] = ("lpep_pickup_datetime", "lpep_dropoff_datetime")

# Column order of the loaded snapshot as delivered.
SNAPSHOT_COLUMNS: tuple[str, ...] = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge", "cbd_congestion_fee",
)

SNAPSHOT_TABLE = "green_taxi_data"
ZONES_TABLE = "zones"

# Lookup layout; LocationID is inferred as a whole number, the rest as text.
ZONE_COLUMNS: tuple[str, ...] = ("LocationID", "Borough", "Zone", "service_zone")

# Missing-value tokens of the lookup loader: a field whose whole text is one
# of these is NULL (exact, case-sensitive). These are the pandas CSV defaults.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class FeedLayout:
    """Positional CSV layout of one service's monthly files and its tables."""

    service: str
    columns: tuple[tuple[str, str], ...]
    pickup: str
    dropoff: str

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def header(self) -> str:
        """The header line that opens every monthly file of this service."""
        return ",".join(self.names)

    @property
    def csv_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _SPARK_TYPES[t], True) for c, t in self.columns])

    @property
    def table_columns(self) -> list[str]:
        """Column order of the history and staging tables."""
        return ["unique_row_id", "filename", *self.names]

    @property
    def table_schema(self) -> T.StructType:
        fields = [T.StructField("unique_row_id", T.StringType(), True),
                  T.StructField("filename", T.StringType(), True)]
        return T.StructType(fields + list(self.csv_schema.fields))

    def history_table(self, database: str = "nyc_taxi") -> str:
        return f"{database}.{self.service}_tripdata"

    def staging_table(self, database: str = "stag") -> str:
        return f"{database}.{self.service}_tripdata"

    def filename(self, month: str) -> str:
        return f"{self.service}_tripdata_{month}.csv"


# Yellow monthly file: 18 fields bound by position.
YELLOW = FeedLayout(
    service="yellow",
    columns=(
        ("VendorID", "string"),
        ("tpep_pickup_datetime", "timestamp_ntz"),
        ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", "int"),
        ("trip_distance", "double"),
        ("RatecodeID", "string"),
        ("store_and_fwd_flag", "string"),
        ("PULocationID", "string"),
        ("DOLocationID", "string"),
        ("payment_type", "int"),
        ("fare_amount", "double"),
        ("extra", "double"),
        ("mta_tax", "double"),
        ("tip_amount", "double"),
        ("tolls_amount", "double"),
        ("improvement_surcharge", "double"),
        ("total_amount", "double"),
        ("congestion_surcharge", "double"),
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
)

# Green monthly file: 20 fields bound by position.
GREEN = FeedLayout(
    service="green",
    columns=(
        ("VendorID", "string"),
        ("lpep_pickup_datetime", "timestamp_ntz"),
        ("lpep_dropoff_datetime", "timestamp_ntz"),
        ("store_and_fwd_flag", "string"),
        ("RatecodeID", "string"),
        ("PULocationID", "string"),
        ("DOLocationID", "string"),
        ("passenger_count", "int"),
        ("trip_distance", "double"),
        ("fare_amount", "double"),
        ("extra", "double"),
        ("mta_tax", "double"),
        ("tip_amount", "double"),
        ("tolls_amount", "double"),
        ("ehail_fee", "double"),
        ("improvement_surcharge", "double"),
        ("total_amount", "double"),
        ("payment_type", "int"),
        ("trip_type", "int"),
        ("congestion_surcharge", "double"),
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
)

LAYOUTS: dict[str, FeedLayout] = {"yellow": YELLOW, "green": GREEN}

SERVICES: tuple[str, ...] = ("yellow", "green")


def layout_for(service: str) -> FeedLayout:
    """Layout of a service. Anything that is not yellow is loaded as green."""
    return YELLOW if service == "yellow" else GREEN


def month_range(first: str, last: str) -> list[str]:
    """Months ``yyyy-MM`` from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    y2, m2 = map(int, last.split("-"))
    out = []
    while (y, m) <= (y2, m2):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# Months of the monthly feed: January 2020 to July 2021.
DEFAULT_MONTHS: tuple[str, ...] = tuple(month_range("2020-01", "2021-07"))
