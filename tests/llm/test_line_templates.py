import random

from sentibar.llm import line_templates


def test_drops_boilerplate_with_varying_fields_and_keeps_copies(spark):
    # All texts below are made up for the test.
    random.seed(4)
    syllables = "ka lo mi ne pu ra si to ve zu".split()
    word = lambda: "".join(random.choice(syllables) for _ in range(3))
    line = lambda: " ".join(word() for _ in range(random.randint(4, 12)))
    rows, boiler = [], {}
    for i in range(60):
        boiler[i] = f"  Posted in section {i} by {word()} on this day of the month {random.randint(1, 9999)}"
        lines = [line() for _ in range(6)]
        lines.insert(random.randint(0, 6), boiler[i])
        rows.append((i, "\n".join(lines), "x"))
    copy = "\n".join(line() for _ in range(8))
    rows += [(100 + i, copy, "x") for i in range(50)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "\n\n", "x"), (203, boiler[0], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, leaf string")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(df).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        lost = 1 if doc_id in boiler or doc_id == 203 else 0
        assert got[doc_id].n_dropped == lost, doc_id
        if text is None:
            assert got[doc_id].text is None
        else:
            left = [x for x in text.split("\n") if not (lost and x in boiler.values())]
            assert got[doc_id].text == "\n".join(left)
    assert line_templates.drop_recurring_lines(df.limit(0)).count() == 0


def dropped(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(df).collect()}
    return [got[i] for i in range(len(texts))]


def prose(lines):
    word = lambda: "".join(random.choice("abcdefghijklmnop") for _ in range(7))
    return [" ".join(word() for _ in range(random.randint(4, 12))) for _ in range(lines)]


def test_drops_blocks_and_lines_between_blanks(spark):
    # All texts below are made up for the test.
    random.seed(6)
    block = ["Home News Sport Weather", "Sign in to your account now", "Choose a language from this list"]
    rows = [("\n".join(block + prose(5)), 3) for _ in range(20)]
    rows += [("\n".join(["This site uses cookies to work", "", *prose(4)]), 1) for _ in range(20)]
    assert dropped(spark, [text for text, _ in rows]) == [lost for _, lost in rows]


def test_copies_and_long_documents_hide_no_boilerplate(spark):
    # All texts below are made up for the test.
    random.seed(7)
    footer, link = "All rights reserved by the owners", "Back to the top of the page"
    rows = [("\n".join([*prose(5), footer, link]), 2) for _ in range(20)]
    rows.append(("\n".join(x for line in prose(100) for x in (line, link)), 100))
    rows += [("\n".join([*copied, footer]), 1) for copied in [prose(8)] for _ in range(200)]
    edited = prose(8)
    rows += [("\n".join(edited[:i % 8] + prose(1) + edited[i % 8 + 1:]), 0) for i in range(100)]
    assert dropped(spark, [text for text, _ in rows]) == [lost for _, lost in rows]


def test_license_lines_leave_and_prose_stays(spark, medium):
    rows = line_templates.cleaned_documents(spark, medium).collect()
    assert not any("licensed under the Apache License" in r.text for r in rows)
    assert sum(r.n_dropped for r in rows) < 0.2 * sum(r.n_lines for r in rows)
