"""Embedded JSON payloads of stored feed pages.

League pages carry ``var datesData = JSON.parse('...')`` and match pages
``var shotsData = JSON.parse('...')``. The argument is JSON text with
punctuation and quotes written as ``\\xNN`` escapes (and non-ASCII characters
as JSON ``\\uNNNN`` escapes). Extraction, unescaping and validation are all
built-in expressions, so pages are processed where they are stored, one row
at a time, with nothing gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.staging import is_one_json_value

# Variable holding the payload, by the URL path segment naming the page type.
PAGE_VARIABLES = {"league": "datesData", "match": "shotsData"}


def page_variable(url: Column) -> Column:
    """``datesData`` for .../league/... URLs, ``shotsData`` for .../match/... URLs."""
    kind = F.regexp_extract(url, r"(?:^|/)(league|match)/", 1)
    out = None
    for segment, var in PAGE_VARIABLES.items():
        out = (F.when(kind == segment, F.lit(var)) if out is None else out.when(kind == segment, F.lit(var)))
    return out


def _argument_pattern(var: str) -> str:
    # The quoted argument holds no raw quote: quotes inside it are \xNN escapes.
    return r"var\s+" + var + r"\s*=\s*JSON\s*\.\s*parse\s*\(\s*'([^']*)'\s*\)"


def unescape_hex(text: Column) -> Column:
    """Decodes ``\\xNN`` escapes to their characters, leaving everything else as is.

    Percent signs and plus signs are protected first, each escape becomes a
    percent escape, and one URL decode turns them all back into characters.
    """
    protected = F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("+"), F.lit("%2B"))
    percent = F.regexp_replace(protected, r"\\x([0-9A-Fa-f]{2})", "%$1")
    return F.try_url_decode(percent)


def extract_payloads(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, var_name, payload (compact JSON) and error.

    ``payload`` is null and ``error`` names the reason when the page failed,
    has no html, lacks the variable, or its argument does not parse.
    """
    var = page_variable(F.col("url"))
    raw = F.lit(None).cast("string")
    for name in PAGE_VARIABLES.values():
        found = F.regexp_extract(F.col("html"), _argument_pattern(name), 1)
        has = F.regexp_like(F.col("html"), F.lit(_argument_pattern(name)))
        raw = F.when((F.col("var_name") == name) & has, found).otherwise(raw)
    staged = pages.select("page_id", "url", "status", "html", var.alias("var_name"))
    staged = staged.withColumn("_raw", raw)
    decoded = unescape_hex(F.col("_raw"))
    compact = F.get_json_object(decoded, "$")
    staged = staged.withColumn("_decoded", decoded).withColumn(
        "_json", F.when(is_one_json_value(decoded), compact)
    )
    error = (
        F.when(F.col("var_name").isNull(), F.lit("unknown page type"))
        .when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.col("html").isNull(), F.lit("no html"))
        .when(F.col("_raw").isNull(), F.lit("variable not found"))
        .when(F.col("_decoded").isNull(), F.lit("undecodable escapes"))
        .when(F.col("_json").isNull(), F.lit("payload is not valid JSON"))
    )
    return staged.select(
        "page_id", "url", "var_name",
        F.when(error.isNull(), F.col("_json")).alias("payload"),
        error.alias("error"),
    )


def league_names_from_urls(pages: DataFrame) -> DataFrame:
    """Distinct NAME segments of .../league/NAME/YEAR URLs, with or without a scheme."""
    name = F.regexp_extract(F.col("url"), r"(?:^|/)league/([^/?#]+)/[0-9]{4}(?:[/?#]|$)", 1)
    return pages.select(name.alias("name")).where(F.col("name") != "").distinct()
