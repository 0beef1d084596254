"""Input table definitions: schemas, keys and the constraints enforced by the store."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.sources.store import Store


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``time_column`` is the date or timestamp used for partitioning and expiry. ``mixes_dates`` means that rows in one
    write may be years apart. ``optional`` lists the nullable columns, and ``max_lengths`` limits string lengths
    in Unicode code points.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    time_column: str | None = None
    mixes_dates: bool = False
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from the store in ``data_dir`` if present, otherwise from its Parquet files."""
        store = Store(spark, data_dir)
        return store.read(self) if store.has(self) else self.read_files(spark, data_dir)

    def read_files(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet``, a file or a directory, with the declared schema."""
        return spark.read.schema(self.ddl).parquet(self.path(data_dir))

    def read_as_delivered(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like :meth:`read`, but infer the schema of raw files so that missing or mistyped columns can be detected."""
        store = Store(spark, data_dir)
        return (
            store.read(self)
            if store.has(self)
            else spark.read.parquet(self.path(data_dir))
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(
            spark.range(0).withColumns(dict.fromkeys(self.columns, F.lit(None)))
        ).limit(0)


SEGMENT_RULES = Table(
    "segment_rules",
    {
        "job_category": "string",
        "churn_definition_days": "int",
        "avg_nights_per_stay": "int",
        "bookings_per_year": "int",
    },
    key="job_category",
)

CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "bigint",
        "join_date": "date",
        "age": "int",
        "job_category": "string",
    },
    key="customer_id",
    max_lengths={"job_category": 50},
)

BOOKINGS = Table(
    "bookings",
    {
        "booking_id": "string",
        "customer_id": "bigint",
        "check_in_date": "date",
        "check_out_date": "date",
        "amount_spent": "double",
        "room_type": "string",
        "booking_channel": "string",
        "num_adults": "int",
        "num_children": "int",
        "special_requests": "string",
        "status": "string",
    },
    key="booking_id",
    time_column="check_in_date",
    mixes_dates=True,
    optional=("special_requests",),
    max_lengths={
        "room_type": 50,
        "booking_channel": 50,
        "special_requests": 100,
        "status": 20,
    },
)

SUPPORT_LOGS = Table(
    "support_logs",
    {
        "interaction_id": "string",
        "customer_id": "bigint",
        "logged_at": "timestamp_ntz",
        "log_text": "string",
    },
    key="interaction_id",
    time_column="logged_at",
    mixes_dates=True,
)

# Parent table first: bookings and support logs reference customers.
GUEST_TABLES = (CUSTOMERS, BOOKINGS, SUPPORT_LOGS)

# Leading columns of every feed message. IDs increase in send order, and rows with the same ID are duplicates.
ENVELOPE_COLUMNS = {
    "message_id": "bigint",
    "batch_date": "date",
    "sent_at": "timestamp_ntz",
}

CUSTOMER_FEED = Table("customer_feed", {**ENVELOPE_COLUMNS, **CUSTOMERS.columns})
BOOKING_FEED = Table("booking_feed", {**ENVELOPE_COLUMNS, **BOOKINGS.columns})
SUPPORT_LOG_FEED = Table(
    "support_log_feed", {**ENVELOPE_COLUMNS, **SUPPORT_LOGS.columns}
)

FEED_BY_TABLE = {
    CUSTOMERS: CUSTOMER_FEED,
    BOOKINGS: BOOKING_FEED,
    SUPPORT_LOGS: SUPPORT_LOG_FEED,
}

OUTSIDE_SCORES = Table(
    "outside_scores",
    {
        "customer_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "score": "double",
    },
)

CAMPAIGN_OFFERS = Table(
    "campaign_offers",
    {
        "offer_id": "bigint",
        "customer_id": "bigint",
        "offered_at": "timestamp_ntz",
        "offer_type": "string",
        "incentive_cost": "double",
    },
)

CAMPAIGN_HOLDOUTS = Table(
    "campaign_holdouts",
    {"holdout_id": "bigint", "customer_id": "bigint", "held_out_at": "timestamp_ntz"},
)

RESERVATIONS = Table(
    "reservations",
    {
        "reservation_id": "bigint",
        "customer_id": "bigint",
        "booked_at": "timestamp_ntz",
        "check_in_date": "date",
        "check_out_date": "date",
        "amount_spent": "double",
        "status_changes": "array<struct<status:string,set_at:timestamp_ntz>>",
    },
    key="reservation_id",
)
