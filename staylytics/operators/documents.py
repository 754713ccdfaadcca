"""Render owner reports as self-contained, three-page HTML documents for A4 printing.

All markup, including charts, is built with Spark string and array functions, so rendering
runs in the JVM and is distributed like any other projection.
"""

import html

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REPORT_CSS = """
@page { size: A4; margin: 2cm; @bottom-right { content: "Page " counter(page) " of " counter(pages) } }
body { font: 11pt/1.4 Georgia, serif; color: #222; max-width: 17cm; margin: auto }
section + section { break-before: page }
h1 { margin-bottom: 0 }
h2 { margin-top: 1.6em; font-size: 13pt; font-variant: small-caps }
.cards { display: grid; grid-template-columns: repeat(3, 1fr); gap: 8pt }
.card { border: 1pt solid #ccc; border-radius: 4pt; padding: 8pt }
.card strong { display: block; font-size: 17pt }
.pos::before { content: "▲ "; color: #17693a }
.neg::before { content: "▼ "; color: #a32626 }
table { width: 17cm; border-collapse: collapse }
th, td { padding: 4pt 0; border-bottom: .5pt solid #ddd; text-align: right }
th:first-child, td:first-child { text-align: left }
.statement tr:last-child { font-weight: bold }
svg text { font: 10px sans-serif; fill: #555; text-anchor: middle }
svg line { stroke: #bbb }
svg polyline { fill: none; stroke: #275d8c; stroke-width: 2 }
svg circle { fill: #275d8c }
"""

_DOCUMENT_TEMPLATE = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"/><title>%s</title><style>%s</style></head><body>
<section><h1>%s</h1><p>%s</p>
<h2>Key figures</h2><div class="cards">%s</div>
<h2>Profit and loss</h2><table class="statement">%s</table></section>
<section><h2>Revenue by month</h2>%s
<h2>Occupancy by month, in percent</h2>%s
<h2>Sales channels</h2><table><tr><th>Channel</th><th>Nights</th><th>Revenue</th></tr>%s</table></section>
<section><h2>Commentary</h2>%s
<footer>Current figures: <a href="%s">your owner portal</a></footer></section>
</body></html>"""

_CARD_TEMPLATE = (
    '<div class="card">%s<strong>%s</strong>'
    '<small>Last month <span class="%s">%s</span><br/>Last year <span class="%s">%s</span></small></div>'
)
_CHART_TEMPLATE = (
    '<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 640 200" role="img">'
    '<line x1="20" x2="620" y1="%1$.1f" y2="%1$.1f"/><polyline points="%2$s"/>%3$s</svg>'
)
_CHART_POINT_TEMPLATE = (
    '<circle cx="%1$.1f" cy="%2$.1f" r="3"/><text x="%1$.1f" y="%2$.1f" dy="-8">%3$s</text>'
    '<text x="%1$.1f" y="192">%4$s</text>'
)
_PLOT_LEFT = 20
_PLOT_WIDTH = 600
_PLOT_TOP = 24
_PLOT_HEIGHT = 150


def _escape_html(text: Column) -> Column:
    for char in "&<>":
        text = F.replace(text, F.lit(char), F.lit(html.escape(char)))
    return text


def _render_items(items: Column | str, render_item, separator: str = "") -> Column:
    return F.array_join(F.transform(items, render_item), separator)


def _render_line_chart(series_col: str, places: int) -> Column:
    """Render a `(label, value)` series as an SVG line chart. The y-axis always includes zero."""
    y_max = F.expr(f"greatest(array_max({series_col}.value), 0)")
    y_range = F.greatest(
        y_max - F.expr(f"least(array_min({series_col}.value), 0)"), F.lit(1.0)
    )
    x_step = F.try_divide(F.lit(_PLOT_WIDTH), F.size(series_col))

    def scale_x(index: Column) -> Column:
        return _PLOT_LEFT + (index + 0.5) * x_step

    def scale_y(value: Column | int) -> Column:
        return _PLOT_TOP + (y_max - value) / y_range * _PLOT_HEIGHT

    def render_vertex(point: Column, index: Column) -> Column:
        return F.format_string("%.1f,%.1f", scale_x(index), scale_y(point["value"]))

    def render_marker(point: Column, index: Column) -> Column:
        value = point["value"]
        return F.format_string(
            _CHART_POINT_TEMPLATE,
            scale_x(index),
            scale_y(value),
            F.format_number(value, places),
            point["label"],
        )

    chart = F.format_string(
        _CHART_TEMPLATE,
        scale_y(0),
        _render_items(series_col, render_vertex, " "),
        _render_items(series_col, render_marker),
    )
    return F.when(F.size(series_col) > 0, chart).otherwise(
        "<p>No nights were sold in these months.</p>"
    )


def _render_card(card: Column) -> Column:
    changes = (
        (F.coalesce(card[f"{name}_direction"], F.lit("")), card[name])
        for name in ("mom", "yoy")
    )
    return F.format_string(
        _CARD_TEMPLATE,
        card["label"],
        card["value"],
        *(part for change in changes for part in change),
    )


def _render_table_row(*cells: Column) -> Column:
    return F.format_string(f"<tr>{'<td>%s</td>' * len(cells)}</tr>", *cells)


def document(portal_url: str) -> Column:
    """Render a `owner_report` record as HTML. Names, sources and commentary are escaped."""
    return F.format_string(
        _DOCUMENT_TEMPLATE,
        _escape_html(F.col("title")),
        F.lit(_REPORT_CSS),
        _escape_html(F.col("property_name")),
        _escape_html(F.concat_ws(", ", "location", "month_label")),
        _render_items("cards", _render_card),
        _render_items(
            "statement", lambda line: _render_table_row(line["label"], line["text"])
        ),
        _render_line_chart("revenue_series", places=0),
        _render_line_chart("occupancy_series", places=1),
        _render_items(
            "sources",
            lambda item: _render_table_row(
                _escape_html(item["source"]), item["nights"], item["text"]
            ),
        ),
        _render_items(
            "paragraphs",
            lambda paragraph: F.format_string("<p>%s</p>", _escape_html(paragraph)),
        ),
        F.lit(html.escape(portal_url)),
    )


def render_documents(reports: DataFrame, portal_url: str) -> DataFrame:
    return reports.select(
        "property_id", "month", "report_key", document(portal_url).alias("document")
    )
