"""Table definitions: schemas, primary and foreign keys, and whether each table identifies hosts."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    `parents` maps each foreign key to the referenced table, which has a column of the same name. A
    `restricted` table contains personal data and is stored separately from analyst-facing tables.
    `split_by` is the partition column: a date column is partitioned by day, any other by hash bucket.
    Each partition can be read and overwritten independently.
    """

    name: str
    columns: dict[str, str]
    key: str | None = None
    unique: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)
    restricted: bool = False
    format: str = "parquet"
    split_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def unique_columns(self) -> tuple[str, ...]:
        return (self.key, *self.unique) if self.key else self.unique

    @property
    def required_columns(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.columns if name == self.key or name in self.parents
        )

    @property
    def constrained_columns(self) -> set[str]:
        return {*self.unique_columns, *self.required_columns}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {data_type}) as {name}"
                for name, data_type in self.columns.items()
            )
        )


RATING_TYPE = "decimal(4,2)"

# Maps the six retained snapshot fields to their warehouse column names.
CORE_FIELDS = {
    "id": "listing_id",
    "host_id": "host_id",
    "neighbourhood_cleansed": "neighbourhood_name",
    "room_type": "room_type",
    "minimum_nights": "minimum_nights",
    "review_scores_rating": "review_scores_rating",
}
CORE_TEXT_COLUMNS = dict.fromkeys(CORE_FIELDS, "string")

LISTING_COLUMNS = {
    "listing_id": "bigint",
    "host_id": "bigint",
    "neighbourhood_name": "string",
    "room_type": "string",
    "minimum_nights": "int",
    "review_scores_rating": RATING_TYPE,
}
LISTING_VALUES = tuple(name for name in LISTING_COLUMNS if name != "listing_id")
LISTING_DETAILS = tuple(name for name in LISTING_VALUES if name != "host_id")
STAY_COLUMNS = ("neighbourhood_name", "room_type", "minimum_nights")

# Rows are applied in load order, then in line order within each load.
LOAD_ORDER = ("load_no", "line_id")

RAW_LISTINGS = Table(
    "raw_listings",
    {
        "line_id": "bigint",
        "load_no": "int",
        "snapshot_date": "date",
        "received_at": "timestamp",
        "id": "bigint",
        "title": "string",
        "description": "string",
        "host_id": "bigint",
        "host_name": "string",
        "neighbourhood_cleansed": "string",
        "room_type": "string",
        "price": "string",
        "minimum_nights": "string",
        "review_scores_rating": "string",
    },
    key="line_id",
    restricted=True,
)

SNAPSHOT_FILES = Table(
    "snapshot_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "snapshot_date": "date",
        "received_at": "timestamp",
        "gz_bytes": "binary",
    },
    key="file_id",
    restricted=True,
)

STAGED_LISTINGS = Table(
    "staged_listings",
    LISTING_COLUMNS,
    key="listing_id",
    restricted=True,
    split_by="listing_id",
)

NEIGHBOURHOODS = Table(
    "neighbourhoods",
    {"neighbourhood_id": "bigint", "neighbourhood_name": "string"},
    key="neighbourhood_id",
    unique=("neighbourhood_name",),
)

REAL_HOSTS = Table("real_hosts", {"host_id": "bigint"}, key="host_id", restricted=True)

HOST_MAPPINGS = Table(
    "host_mappings",
    {"pseudo_host_id": "string", "host_id": "bigint"},
    key="pseudo_host_id",
    unique=("host_id",),
    restricted=True,
)

PSEUDO_HOSTS = Table("pseudo_hosts", {"pseudo_host_id": "string"}, key="pseudo_host_id")

LISTING_FACTS = Table(
    "listing_facts",
    {
        "listing_id": "bigint",
        "pseudo_host_id": "string",
        "neighbourhood_id": "bigint",
        "room_type": "string",
        "minimum_nights": "int",
        "review_scores_rating": RATING_TYPE,
    },
    key="listing_id",
    parents={
        "pseudo_host_id": PSEUDO_HOSTS.name,
        "neighbourhood_id": NEIGHBOURHOODS.name,
    },
    split_by="listing_id",
)

HOST_TABLES = (REAL_HOSTS, HOST_MAPPINGS, PSEUDO_HOSTS)
STAR_TABLES = (NEIGHBOURHOODS, *HOST_TABLES, LISTING_FACTS)
WAREHOUSE_TABLES = (STAGED_LISTINGS, *STAR_TABLES)
INPUT_TABLES = (RAW_LISTINGS, SNAPSHOT_FILES, *WAREHOUSE_TABLES)
