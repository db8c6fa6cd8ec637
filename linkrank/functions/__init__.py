"""Column expressions shared by the operators; all run inside the JVM."""

from linkrank.functions.text import (
    LINK_PATTERN,
    RECORD_DELIMITER,
    OUTLINK_DELIMITER,
    double_text,
    first_tag,
    is_staging_file,
    jtrim,
    link_targets,
    parse_java_double,
    split_dropping_trailing_empty,
)

__all__ = [
    "LINK_PATTERN",
    "RECORD_DELIMITER",
    "OUTLINK_DELIMITER",
    "double_text",
    "first_tag",
    "is_staging_file",
    "jtrim",
    "link_targets",
    "parse_java_double",
    "split_dropping_trailing_empty",
]
