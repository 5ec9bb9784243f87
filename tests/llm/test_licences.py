import textwrap

from blotter.llm.licences import KNOWN, MIT, TEXTS, find_licences, known_licences


def test_licences_in_other_wordings_and_odd_rows(spark):
    mit = "Copyright (c) 2020 Jane Doe\n\n" + MIT.replace("sublicense", "sub-licence").upper().replace(",", " ,")
    docs = spark.createDataFrame(
        [
            (1, mit, "x"), (2, "Some prose.\n* Licenced under CC-BY-NC 4.0\nMore prose.", "x"), (3, None, "x"), (4, "", "x"), (5, MIT + " And more.", "x"),
            (6, "Released under the MIT License.", "x"), (6, "Released under the MIT License.", "x"), (7, "word " * 50_000 + "\nLICENSED UNDER THE APACHE LICENSE, VERSION 2.0", "x"),
        ],
        "doc_id long, text string, licence string",
    )
    got = {r.doc_id: (r.licence, r.notices) for r in find_licences(docs, known_licences(spark)).collect()}
    assert got == {
        1: (["MIT"], []), 2: ([], ["CC-BY-NC-4.0"]), 3: ([], []), 4: ([], []), 5: ([], []), 6: (["MIT"], ["MIT"]), 7: ([], ["Apache-2.0"]),
    }
    assert find_licences(docs.limit(0), known_licences(spark)).count() == 0


def test_every_known_wording_finds_itself(spark):
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(KNOWN)], "doc_id long, text string")
    got = {r.doc_id: r.licence for r in find_licences(docs, known_licences(spark)).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(KNOWN)}


def test_whole_texts_of_common_licences(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"]
    texts = {name: (TEXTS / f"{name}.txt").read_text("utf-8") for name in names}
    rows = [(name, text.upper()) for name, text in texts.items()]
    rows += [("GPL-3.0 terms", texts["GPL-3.0"].split("END OF TERMS")[0]), ("GPL-2.0 old", texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "675 Mass Ave, Cambridge, MA 02139"))]
    got = {r.doc_id: r.licence for r in find_licences(spark.createDataFrame(rows, "doc_id string, text string"), known_licences(spark)).collect()}
    assert got == {key: [key.split()[0]] for key, _ in rows}


def test_copyright_lines_and_line_breaks_make_no_difference(spark):
    bsd = next(t for name, t in KNOWN if name == "BSD-3-Clause")
    holders = [
        "Copyright (c) Microsoft Corporation.", "Copyright Jane Doe 2020", "Copyright Jane Doe", "© 2020 Jane Doe", "Copyright © Jane Doe. All rights reserved.",
        "Copyright The Example Authors 2019", "Copyright 2020 Jane Doe",
    ]
    rows = [(f"MIT {h}", f"{h}\n\n{MIT}") for h in holders]
    # Some of these widths start a line with "copyright", some part it from "owner".
    rows += [(f"BSD-3-Clause {w}", textwrap.fill(bsd.replace("COPYRIGHT HOLDER", "COPYRIGHT OWNER"), w)) for w in range(30, 100)]
    got = {r.doc_id: r.licence for r in find_licences(spark.createDataFrame(rows, "doc_id string, text string"), known_licences(spark)).collect()}
    assert got == {key: [key.split()[0]] for key, _ in rows}
