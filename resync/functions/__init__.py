"""Column builders used by the operators.

Everything here returns a ``pyspark.sql.Column`` built from native Spark
expressions, so the work stays inside the JVM and in whole-stage codegen
where Spark supports it.
"""

from resync.functions.custom_fields import (
    INTEGER_TEXT,
    PROFILE_FIELDS,
    FieldSpec,
    coded_value,
    decode_coded_field,
    raw_custom_field,
)
from resync.functions.dates import date_prefix, run_date_text, sync_date
from resync.functions.paths import (
    native_path,
    path_external_id,
    path_id_type,
    path_native_vanid,
    path_tail,
)
from resync.functions.text import (
    DEFAULT_EXPANSIONS,
    RACE_RELABEL_RULES,
    SOURCE_RACE_CATEGORIES,
    VOTER_FILE_UNAVAILABLE,
    camel_case,
    cut_error,
    join_names,
    normalise_label,
    normalise_id_type,
    relabel,
)

__all__ = [
    "DEFAULT_EXPANSIONS", "FieldSpec", "INTEGER_TEXT", "PROFILE_FIELDS",
    "RACE_RELABEL_RULES", "SOURCE_RACE_CATEGORIES", "VOTER_FILE_UNAVAILABLE",
    "camel_case", "coded_value", "cut_error", "date_prefix", "decode_coded_field",
    "join_names", "native_path", "normalise_id_type", "normalise_label",
    "path_external_id", "path_id_type", "path_native_vanid", "path_tail", "raw_custom_field",
    "relabel", "run_date_text", "sync_date",
]
