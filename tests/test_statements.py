import json
import re

import pandas as pd
from pyspark.sql import functions as F

import brute
from quarterline.sources.schemas import STATEMENT_PAGES


def page(items, dates, listed=None):
    """A made-up statement page in the stored layout: a JSON grid and its datafields list."""
    objs = []
    for name, cells in items:
        o = {"field_name": name, "popup_icon": "<div class='ico'></div>"}
        o.update(cells)
        objs.append(o)
    fields = ",\n".join(f"    {{ name: '{d}', type: 'string' }}" for d in (listed if listed is not None else dates))
    return ("<html><body><script type=\"text/javascript\">\nvar originalData = " + json.dumps(objs) + ";\n"
            "var source =\n{\n  datatype: \"json\",\n  datafields:\n  [\n    { name: 'field_name' },\n"
            + fields + "\n  ],\n};\n</script></body></html>")


def pages_df(spark, rows):
    from datetime import datetime, timezone

    full = [(i, k, st, f"https://example.invalid/{k}/{st}", datetime(2024, 11, 1, tzinfo=timezone.utc).replace(day=d), h)
            for i, (k, st, d, h) in enumerate(rows)]
    return spark.createDataFrame(full, STATEMENT_PAGES)


def _python_cells(data_dir):
    p = brute.load(data_dir, "statement_pages")
    rows = []
    for pid, key, st, h in zip(p["page_id"], p["source_key"], p["statement"], p["html"]):
        if "var originalData = " not in h:
            continue
        arr = json.loads(re.search(r"var originalData = (.*);", h).group(1))
        listed = re.findall(r"name: '(\d{4}-\d{2}-\d{2})'", h.split("datafields")[-1])
        for pos, o in enumerate(arr):
            m = re.search(r"<(a|span)\b[^>]*>(.*?)</\1>", o["field_name"])
            item = m.group(2).replace("&amp;", "&")
            for d in dict.fromkeys(listed):
                if d in o:
                    rows.append((pid, pos, d, item, o[d]))
    return pd.DataFrame(rows, columns=["page_id", "item_pos", "date", "item", "cell"])


def test_extract_cells_matches_python_parse(spark, sf01):
    from quarterline.plans import statements as ST

    got = ST.extract_statement_cells(spark, sf01).withColumn("date", F.col("date").cast("string")).toPandas()
    want = _python_cells(sf01)
    brute.assert_same(got[want.columns], want, ["page_id", "item_pos", "date"])


def test_page_status_and_urls(spark, sf01):
    from quarterline.plans import statements as ST

    status = ST.page_status(spark, sf01).toPandas()
    sym = brute.load(sf01, "symbols")
    assert set(status["source_key"]) == set(sym["source_key"].str.strip())
    invalid = set(sym[~sym["resolved_url"].fillna("").str.contains("stocks")]["source_key"].str.strip())
    assert set(status[status["status"] == "invalid"]["source_key"]) == invalid
    urls = ST.statement_urls(spark, sf01).toPandas()
    assert len(urls) == 4 * (len(sym) - len(invalid))
    assert urls["url"].str.endswith("?freq=Q").all() and urls["url"].str.contains("/stocks/charts/").all()
