"""Writing feeds with standard spellings."""

from roadrisk.plans import spellings


def test_feeds_are_joined_to_changed_values_only(spark, sf_small, tmp_path, monkeypatch):
    joined = []

    def spied(feed, values):
        joined.append(values)
        return with_standard_spellings(feed, values)

    with_standard_spellings = spellings.with_standard_spellings
    monkeypatch.setattr(spellings, "with_standard_spellings", spied)
    found = spellings.standardise_spellings(spark, sf_small, str(tmp_path / "out"))
    changed = found.where("value <> standard")
    assert 0 < changed.count() < found.count()
    assert [v.count() for v in joined] == [changed.count()] * 2
