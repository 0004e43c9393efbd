from quadrat.sources.uploads import LAYOUTS, read_survey_uploads

# A made-up survey, and lines that fit neither their layout nor their types.
SURVEY = {"survey_id": "7", "site_id": "3", "survey_date": "2021-05-06", "observer": "NA", "effort_minutes": "NA",
          "uploaded_at": "2021-05-07T01:02:03.000004Z"}


def line(names, sep, **changes):
    values = {c: "1" for c in names} | SURVEY | changes
    return sep.join(values[c] for c in names)


def test_layouts_agree_and_bad_lines_are_set_aside(spark, tmp_path):
    for k, (layout, (sep, names)) in enumerate(LAYOUTS.items()):
        sep = sep or "  "
        (tmp_path / layout).mkdir()
        lines = [sep.join(names), line(names, sep), line(names, sep, survey_id=str(10 + k)), line(names, sep, site_id="x1"),
                 line(names, sep, survey_id="NA"), sep.join(["1", "2"]), line(names, sep) + sep + "9"]
        (tmp_path / layout / "crew.txt").write_text("\n".join(lines) + "\n")
    surveys, aside = read_survey_uploads(spark, str(tmp_path))
    rows = {r["survey_id"]: r for r in surveys.collect()}
    assert sorted(rows) == [7, 10, 11, 12]
    assert len({tuple(r)[1:] for r in rows.values()}) == 1
    assert (rows[7]["observer"], rows[7]["effort_minutes"], rows[7]["uploaded_at"].microsecond) == ("NA", None, 4)
    found = aside.collect()
    assert sorted(r["layout"] for r in found) == sorted(4 * list(LAYOUTS))
    assert all(r["file"].endswith("crew.txt") and r["line"] for r in found)
