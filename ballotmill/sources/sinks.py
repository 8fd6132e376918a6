"""Write results as Parquet or CSV.

Each writer reads its output back and returns it, so callers see exactly what was published
without recomputing it.
"""

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Characters that Spark escapes in partition folder names.
_UNSAFE_IN_FOLDER_NAME = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed for a lossless round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# Null is written as an empty field and the empty string as "". The reader distinguishes them only
# if ``nullValue`` never occurs in the data, so it is set to the Unicode noncharacter U+FFFF.
CSV = FileFormat(
    "csv",
    options={
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={"multiLine": "true", "nullValue": chr(0xFFFF), "mode": "FAILFAST"},
)


def overwrite(
    rows: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    partition_by: Iterable[str] = (),
) -> DataFrame:
    """Overwrite the output at ``path`` with ``rows``."""
    rows.write.save(
        path, file_format.name, "overwrite", list(partition_by), **file_format.options
    )
    return read_back(rows, path, file_format)


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable[int | str],
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Overwrite the partitions where ``column`` is in ``values``, leaving all others unchanged.

    Dynamic partition overwrite only replaces partitions that receive rows. Requested partitions
    with no rows are overwritten with empty output to remove stale data.
    """
    values = list(values)
    observation = Observation()
    observed_df = rows.filter(F.col(column).isin(values)).observe(
        observation, F.collect_set(column).alias("values")
    )
    observed_df.write.save(
        path,
        file_format.name,
        "overwrite",
        [column],
        partitionOverwriteMode="dynamic",
        **file_format.options,
    )
    for value in set(values) - set(observation.get["values"]):
        escaped_value = _UNSAFE_IN_FOLDER_NAME.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )
        overwrite(
            rows.drop(column).limit(0), f"{path}/{column}={escaped_value}", file_format
        )
    return read_back(rows, path, file_format)


def read_back(
    template: DataFrame, path: str, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Read the output at ``path`` using the schema and column order of ``template``."""
    options = {**file_format.options, **file_format.read_options}
    return template.sparkSession.read.load(
        path, file_format.name, template.schema, **options
    ).select(template.columns)


def quarantine(
    rejects: DataFrame, path: str, years: Iterable[int] | None = None
) -> None:
    """Write rejected rows and warn if there are any. If ``years`` is given, overwrite only those partitions."""
    observation = Observation()
    observed_df = rejects.observe(observation, F.count("*").alias("n_rows"))
    if years is None:
        observed_df.write.parquet(path, mode="overwrite")
    else:
        replace_partitions(observed_df, path, "year", years)
    if n_rows := observation.get["n_rows"]:
        log.warning("%d rows set aside in %s", n_rows, path)
