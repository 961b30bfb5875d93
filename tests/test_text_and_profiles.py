import unicodedata
from collections import defaultdict

import regex
from lakeshow.plans import shows as S
from lakeshow.plans.silver import current_shows, silver_cast, silver_shows
from lakeshow.sources.landed import  SHOWS, read_raw
from tests.conftest import data_dir


def _current_names(spark, d):
    return {r.id: r.name for r in current_shows(read_raw(spark, d, SHOWS), ["name"]).collect() if r.name is not None}


def test_title_search_index_brute_force(spark):
    d = data_dir("odd")
    index = defaultdict(set)
    for i, name in _current_names(spark, d).items():
        for tok in set(regex.findall(r"[\p{L}\p{Nd}]+", unicodedata.normalize("NFKC", name).casefold())):
            index[tok].add(i)
    got = {r.token: (list(r.show_ids), r.shows) for r in S.build_title_search_index(spark, d).collect()}
    assert got == {k: (sorted(v), len(v)) for k, v in index.items()}
