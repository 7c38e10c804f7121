"""Export a graph as dynamic GEXF, the XML format that graph viewers use to show growth over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, struct, to_xml, when

from forgelens.sources.scratch import create_small_dataframe

# Static XML before the nodes, between nodes and edges, and after the edges.
_DOCUMENT_TEMPLATE = [
    (
        0,
        '<gexf xmlns="http://gexf.net/1.3" version="1.3"><graph mode="dynamic" timeformat="integer"><nodes>',
    ),
    (2, "</nodes><edges>"),
    (4, "</edges></graph></gexf>"),
]
_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f]"


def render_gexf_lines(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Render ``build_viewer_tables`` output as GEXF lines, sorted so part files concatenate into one document."""
    common_attributes = {"label": "Label", "start": "month_idx"}
    node_xml = _build_xml_element("node", id="Id", **common_attributes)
    direction = when(col("Type") == "Directed", "directed").otherwise("undirected")
    edge_xml = _build_xml_element(
        "edge",
        source="Source",
        target="Target",
        type=direction,
        weight="Weight",
        **common_attributes,
    )
    template = create_small_dataframe(
        nodes.sparkSession, _DOCUMENT_TEMPLATE, "section int, line string"
    )
    lines = template.union(nodes.select(lit(1), node_xml)).union(
        edges.select(lit(3), edge_xml)
    )
    return lines.orderBy("section", "line").select("line")


def _build_xml_element(tag: str, **attributes: Column | str) -> Column:
    values = (
        regexp_replace(value, _INVALID_XML_CHARS, "�").alias(f"_{name}")
        for name, value in attributes.items()
    )
    return to_xml(struct(*values), {"rowTag": tag})
