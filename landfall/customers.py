"""Customer schemas for each table, and the merge rule for upserting customers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall.operators.lineage import SOURCE_FILE
from landfall.operators.merge import MergeRule

ROW_TAG = "Customer"
ROOT_TAG = "Root"
CUSTOMER_ID = "_CustomerID"
PARTITION_DATE = "Date"
TABLE_NAME = "table_name"

RAW_TABLE = "raw_customer_table"
PROCESSED_TABLE = "processed_customer_table"

# A postal code is an XML Schema unsignedInt.
MAX_POSTAL_CODE = 4_294_967_295


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_FULL_ADDRESS = StructField(
    "FullAddress",
    StructType(
        [
            *_string_fields("Address", "City", "Country"),
            StructField("PostalCode", LongType()),
            *_string_fields("Region"),
        ]
    ),
)

# Schema of an incoming XML or JSON customer record. XML attributes are prefixed with an underscore.
RECORD_SCHEMA = StructType(
    [
        *_string_fields("CompanyName", "ContactName", "ContactTitle"),
        _FULL_ADDRESS,
        *_string_fields("Phone", CUSTOMER_ID),
    ]
)

# Schema of a published message: the record plus the optional fields that some sources send.
MESSAGE_SCHEMA = StructType(
    [
        *_string_fields("CompanyName", "ContactName", "ContactTitle"),
        StructField("Email", ArrayType(StringType())),
        *_string_fields("Fax"),
        _FULL_ADDRESS,
        *_string_fields("Phone", CUSTOMER_ID, "_Status"),
    ]
)

RAW_SCHEMA = StructType([*RECORD_SCHEMA, *_string_fields(SOURCE_FILE)])

_FLAT_DATA_FIELDS = [
    *_string_fields("CompanyName", "ContactName", "ContactTitle"),
    *(
        StructField(f"{_FULL_ADDRESS.name}.{field.name}", field.dataType)
        for field in _FULL_ADDRESS.dataType
    ),
    *_string_fields("Phone"),
]

# Flattened column names of the nine customer data fields.
DATA_FIELDS = tuple(field.name for field in _FLAT_DATA_FIELDS)

_LINEAGE_FIELDS = [
    *_string_fields("meta_original_source", "meta_source_table", "meta_pipeline_name"),
    StructField("meta_pii_flag", BooleanType()),
    *_string_fields("meta_data_classification"),
]

# Lineage columns stored in the processed table.
STORED_LINEAGE_COLUMNS = tuple(field.name for field in _LINEAGE_FIELDS)

PROCESSED_SCHEMA = StructType(
    [*_FLAT_DATA_FIELDS, *_string_fields(CUSTOMER_ID, PARTITION_DATE), *_LINEAGE_FIELDS]
)

# On match, update the data fields but preserve the date and lineage of the initial load. Every job first
# deduplicates its source to the latest row per id.
MERGE_RULE = MergeRule(keys=(CUSTOMER_ID,), update=DATA_FIELDS, unique_source=True)


def with_flat_names(processed_df: DataFrame) -> DataFrame:
    """Rename the ``FullAddress_X`` columns of an exported processed table to ``FullAddress.X``."""
    return processed_df.withColumnsRenamed(
        {name.replace(".", "_"): name for name in DATA_FIELDS if "." in name}
    )


def with_export_names(flat_df: DataFrame) -> DataFrame:
    """Rename the ``FullAddress.X`` columns to ``FullAddress_X``, for readers that cannot take dots."""
    return flat_df.withColumnsRenamed(
        {name: name.replace(".", "_") for name in DATA_FIELDS if "." in name}
    )


def union_customer_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the customer ids of all ``tables``, keeping duplicates and tagging each row with its ``table_name``."""
    id_dfs = (
        df.select(F.lit(name).alias(TABLE_NAME), CUSTOMER_ID)
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, id_dfs)
