"""Scans: wiki dumps (text files or a table of lines) and saved link graphs."""

from linkrank.sources.wiki import (
    WIKI_LINES_SCHEMA,
    corpus_from_table,
    dedupe_lines,
    read_table,
    read_wiki_lines,
    split_path_list,
)
from linkrank.sources.wiki_dump import read_wiki_dump
from linkrank.sources.link_graph_text import parse_link_graph_lines, read_link_graph

__all__ = [
    "WIKI_LINES_SCHEMA",
    "corpus_from_table",
    "dedupe_lines",
    "parse_link_graph_lines",
    "read_link_graph",
    "read_table",
    "read_wiki_dump",
    "read_wiki_lines",
    "split_path_list",
]
