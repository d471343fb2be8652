"""Properties: the result does not depend on row order or on how lines are split into files."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedgate.operators.matching import new_records
from feedgate.sources.landing import batch_rows
from feedgate.sources.legacy_store import stored_rows
from tests.helpers import cdr, landing, legacy_store, line_of

DAYS = ["20171014", "20171015"]
records = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(["133842", "093005", "93005"]),
              st.sampled_from(["a", "b", "", None, "1", "12"]), st.sampled_from(["c", "23", "3", None]),
              st.sampled_from(["1", "2"])),
    min_size=1, max_size=12)


def key_bag(rows):
    from collections import Counter

    return Counter((r["source"], r["part_key"], r["_c5"] or "", r["_c6"] or "", r["_c12"]) for r in rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=records, stored=records, split=st.integers(min_value=1, max_value=4), seed=st.randoms())
def test_order_and_file_split_do_not_matter(spark, batch, stored, split, seed):
    recs = [cdr(d, t, a, b, p) for d, t, a, b, p in batch]
    store = stored_rows(legacy_store(spark, [cdr(d, t, a, b, p) for d, t, a, b, p in stored]))

    files1, lines1 = landing(spark, [(1, "a.dat")], [(1, i + 1, line_of(r)) for i, r in enumerate(recs)])
    shuffled = list(recs)
    seed.shuffle(shuffled)
    files2, lines2 = landing(spark, [(i + 1, f"f{i}.dat") for i in range(split)],
                             [((i % split) + 1, i + 1, line_of(r)) for i, r in enumerate(shuffled)])
    one = new_records(batch_rows(files1, lines1), store).collect()
    two = new_records(batch_rows(files2, lines2), store).collect()
    assert key_bag(one) == key_bag(two)
    # Everything new, once stored, makes a second pass add nothing.
    again = new_records(batch_rows(files1, lines1), new_records(batch_rows(files1, lines1), store)
                        .unionByName(store.drop("file_path", "part_day"), allowMissingColumns=True))
    assert again.count() == 0


field_text = st.text(alphabet=st.sampled_from(list('ab1| ",é\t')), min_size=0, max_size=6)


def representable(v: str | None) -> bool:
    """Values the delimited format can carry: a value that must be quoted may not hold a
    quote directly followed by the separator."""
    if v is None:
        return True
    needs_quotes = "|" in v or v.startswith('"')
    return not (needs_quotes and '"|' in v)
