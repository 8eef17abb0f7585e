import pyarrow as pa

from vitrine.operators.html_pass import PAGES_TOGETHER, PageReader, features_in_parts
from vitrine.profile import DEFAULT_PROFILE


def test_features_of_large_batches_come_in_small_parts():
    pages = [None, *(f"<a href='/p/{i}'>x</a>" for i in range(1, 1000))]
    parts = list(features_in_parts([pa.array(pages), pa.array([], pa.string()), pa.array(pages[:3])], PageReader(DEFAULT_PROFILE, ("links",))))
    assert max(map(len, parts)) == PAGES_TOGETHER
    hrefs = [[a["href"] for a in page["anchors"]] for part in parts for page in part.to_pylist()]
    expected = [[], *([f"/p/{i}"] for i in range(1, 1000))]
    assert hrefs == expected + expected[:3]
