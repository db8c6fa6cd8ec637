"""Text sinks: the ranking file and the link-graph text layout."""

from linkrank.sinks.text import (
    check_link_graph_lines,
    link_graph_lines,
    ranking_lines,
    write_link_graph,
    write_ranking,
)

__all__ = [
    "check_link_graph_lines",
    "link_graph_lines",
    "ranking_lines",
    "write_link_graph",
    "write_ranking",
]
