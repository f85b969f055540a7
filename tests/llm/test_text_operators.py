"""Text operators on small tables with null, empty, long and repeated texts and clashing column names."""

import random
import re
import textwrap
import time
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lexiflow.llm import contamination, licenses, line_runs, main_text, pieces, simhash, token_counts

WORDS = "amber basin cedar delta ember frost grove haven islet jetty knoll ledge marsh north ocean pines quarry ridge shore tidal".split()


def prose(seed: int, count: int) -> str:
    chooser = random.Random(seed)
    return " ".join(chooser.choice(WORDS) + str(chooser.randrange(50)) for _ in range(count))


def table(spark, texts, first=1):
    """Documents with a repeated row, a row without id, and columns that the operators also use."""
    rows = [(i, text, "x", 0) for i, text in enumerate(texts, first)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], "x", 0)], "doc_id bigint, text string, text_key string, fingerprint int")


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [prose(1, 80), None, "", " \n\t ", "é" * 50_000, "a\n" * 3000, "\x00  \U0001d54f <s>"])


@pytest.mark.parametrize(
    "run",
    [
        lambda docs: licenses.scan_licenses(docs),
        lambda docs: pieces.encode_documents(docs, pieces.model_path()),
        lambda docs: token_counts.section_token_counts(docs, token_counts.ranks_path()),
        lambda docs: simhash.near_duplicates(docs),
        lambda docs: line_runs.remove_repeated_passages(docs),
    ],
)
def test_odd_rows_and_empty_tables(odd, run):
    assert run(odd).collect() is not None
    assert run(odd.limit(0)).count() == 0


def test_pieces_equal_the_library_and_round_trip():
    codec = pieces.PieceCodec(open(pieces.model_path(), "rb").read())
    chooser = random.Random(3)
    letters = " abcdefghijklmnoprstuvw  \n\t.é中\U0001d54f0123TheERS"
    texts = ["".join(chooser.choices(letters, k=chooser.randrange(60))) for _ in range(2000)]
    texts += ["a" * 5000, " " * 3000, "theinather" * 400, "\x00", "<s>", "", prose(5, 300)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == codec.model.encode(text)
        assert codec.decode(ids) == text
    assert codec.encode(None) == [] and codec.decode(None) == ""


def unigram_model(scores: dict[str, float]) -> bytes:
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    for text, score, kind in [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *[(text, score, 1) for text, score in scores.items()]]:
        model.pieces.add(piece=text, score=score, type=kind)
    return model.SerializeToString()


def test_unigram_pieces_have_the_highest_score():
    chooser = random.Random(4)
    scores = {"".join(chooser.choices("▁abc", k=size)): -chooser.uniform(1, 9) for size in (1, 1, 1, 1, 2, 2, 3, 3, 4, 5) for _ in range(6)}
    codec = pieces.PieceCodec(unigram_model(scores))
    assert not codec.merges and not codec.whole_words
    for _ in range(300):
        text = "".join(chooser.choices("abc d", k=chooser.randrange(1, 200)))
        assert codec.encode(text) == codec.model.encode(text)


def test_final_pieces_are_given_out_early():
    codec = pieces.PieceCodec(open(pieces.model_path(), "rb").read())
    parts = list(codec.segments("thering" * 2000))
    assert len(parts) > 20 and max(map(len, parts)) < 200


def test_section_tokens_add_up_and_crossing_tokens_go_to_the_larger_share(spark):
    text = "First line é\n\n\n  second line\nthird"
    rows = token_counts.section_token_counts(table(spark, [text, None]), token_counts.ranks_path()).where("doc_id = 1").limit(5).orderBy("section").collect()
    assert "".join(text[row.begin : row.end] for row in rows) == text
    encoder, *_ = token_counts._encoding(open(token_counts.ranks_path(), "rb").read())
    assert sum(row.n_tokens for row in rows) == len(encoder.encode_ordinary(text))
    owners = token_counts.allocate(np.array([0, 2, 4]), np.array([2, 6, 8]), np.array([0, 3, 6, 8]))
    assert owners.tolist() == [0, 1, 1]


def test_near_duplicates_equal_comparing_all_pairs(spark):
    base = prose(7, 400).split()
    texts = [prose(seed, 60) for seed in range(20)]
    for seed in range(60):
        changed = list(base)
        changed[seed * 5] = "other"
        texts.append(" ".join(changed))
    texts += ["", None, "One two", "one TWO"]
    found = {row.doc_id: row for row in simhash.near_duplicates(table(spark, texts)).collect() if row.doc_id}
    prints = {i: simhash.fingerprint(text) for i, text in enumerate(texts, 1)}
    smallest = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            smallest[i] = min(smallest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: found[i].component_id for i in prints} == smallest
    assert {i: int(found[i].fingerprint, 16) for i in prints} == prints
    assert len(set(smallest.values())) < 60


def test_close_fingerprints_do_not_depend_on_the_groups(spark):
    assert [simhash.shared_groups(count, 3) for count in (0, 10**6, 10**8, 10**9)] == [3, 3, 4, 5]
    chooser = random.Random(13)
    prints = [chooser.getrandbits(64) for _ in range(40)]
    prints += [number ^ sum(1 << bit for bit in chooser.sample(range(64), chooser.randint(1, 5))) for number in prints]
    frame = spark.createDataFrame([(i, number - (number >> 63 << 64)) for i, number in enumerate(prints)], "rep bigint, fingerprint bigint")
    wanted = {frozenset((i, j)) for i in range(80) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3}
    for shared in (3, 4, 5):
        assert {frozenset(row) for row in simhash.close_fingerprints(frame, 3, shared).collect()} == wanted


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    shingles = ["a b c", "b c d", "c d a"]
    hashes = [row[0] % (1 << 64) for row in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > 3)
    assert simhash.fingerprint("A b\tC d\n\n a") == wanted
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


def test_later_copies_of_passages_are_removed(spark):
    passage = "\n".join(prose(seed, 20) for seed in range(3))
    short = prose(50, 20)
    texts = [
        f"{prose(20, 12)}\n{passage}\n{short}",
        f"{short}\n{prose(21, 12)}\n\n{passage}\n{prose(22, 60)}",
        f"{prose(23, 12)}\n{passage}\n{prose(24, 5)}\n{passage}",
        f"{prose(22, 60)}",
    ]
    docs = table(spark, texts).where("doc_id is not null").distinct()
    result = line_runs.remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    found = {row.doc_id: row for row in result.collect()}
    assert found[1].text == texts[0]
    assert found[2].text == f"{short}\n{prose(21, 12)}\n\n{prose(22, 60)}"
    assert found[3].text == f"{prose(23, 12)}\n{prose(24, 5)}"
    assert found[4].text == "" and found[4].removed_lines == 1


def test_overlapping_copies_in_one_document_keep_the_first(spark):
    line = prose(9, 30)
    found = line_runs.remove_repeated_passages(spark.createDataFrame([(1, "\n".join([line] * 7))], "doc_id int, text string")).first()
    assert found.text == f"{line}\n{line}" and found.removed_lines == 5


def plain_distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        following = [i]
        for j, other in enumerate(text, 1):
            following.append(min(row[j] + 1, following[j - 1] + 1, row[j - 1] + (char != other)))
        row = following
    return min(row)


def test_benchmark_passages_are_found_within_the_edit_budget(spark):
    chooser = random.Random(5)
    items = [prose(100 + i, 14) for i in range(8)]
    texts = []
    for number in range(60):
        passage = list(items[number % 8])
        for _ in range(number // 4):
            place = chooser.randrange(len(passage))
            passage[place : place + 1] = chooser.choice(["", "zz", "y"])
        texts.append(prose(number, 30) + "  " + "".join(passage).upper() + "\n" + prose(number + 500, 30))
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "tiny"), (0, items[0])], "item_id int, text string")
    docs = table(spark, [*texts, None, ""])
    found = {(row.doc_id, row.item_id): row for row in contamination.benchmark_matches(docs, benchmark).collect() if row.doc_id}
    for number, text in enumerate(texts):
        for item_id, item in enumerate(items):
            edits = plain_distance(item, " ".join(text.lower().split()))
            match = found.get((number + 1, item_id))
            assert (match is not None) == (edits <= len(item) // 10)
            assert match is None or match.edits == edits
    blocks = contamination.benchmark_matches(docs, benchmark, index_chars=300).select("doc_id", "item_id").distinct()
    assert {(row.doc_id, row.item_id) for row in blocks.collect() if row.doc_id} == set(found)


def test_licenses_are_told_apart_by_their_words():
    find = lambda text: [(notice[0], text[notice[1] : notice[2]]) for notice in licenses.find_notices(text)]
    assert find("x y.\nLicensed under the Apache License, Version 2.0.\nz") == [("Apache-2.0", "Licensed under the Apache License, Version 2.0")]
    assert [name for name, _ in find("This work is licensed under the GNU General Public License, version 3.\nReleased under the MIT License.")] == ["GPL-3.0", "MIT"]
    assert find("Licensed under the Apache License, Version 7.0.") == []
    assert find("We talked about licenses and the license fee of the town.") == []
    for name, wording in licenses.NOTICES:
        wrapped = wording.replace(". ", ".\n")
        assert name in [found for found, _ in find(f"{prose(1, 9)}\n{wrapped}\n{prose(2, 9)}")]


def test_licenses_are_found_anywhere_in_a_line():
    names = lambda text: [notice[0] for notice in licenses.find_notices(text)]
    for short in ("Licensed under CC BY 4.0", "Released under the MIT License"):
        name = dict((wording, name) for name, wording in licenses.NOTICES)[short]
        assert names(f"{prose(1, 300)}. {short}. {prose(2, 300)}") == [name]
    each = [(name, wording) for name, wording in licenses.NOTICES]
    assert names(f" {prose(3, 5)} ".join(wording for _, wording in each)) == [name for name, _ in each]
    assert names("Released under the MIT License. Licensed under CC BY 4.0. Released under the MIT License.") == ["MIT", "CC-BY-4.0", "MIT"]
    for width in (30, 50, 70):
        for name, wording in each:
            assert names("\n".join(f" * {line}" for line in textwrap.wrap(wording, width))) == [name]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div>%s<aside>Other news</aside><script>var a = "</p>";</script>
<div id="comments"><p>Nice article, thanks for writing all of this down for us.</p></div><form><label>Mail</label></form><footer>&copy; 2020</footer></body></html>"""


def test_main_text_is_the_article():
    body = "<h1>A &amp; B</h1><p>One  <b>bo</b>ld\n word<br><p>Ti.</p><div class='ad'>Buy</div><p>Last&nbsp;one < 3"
    wanted = "A & B\nOne bold word\nTi.\nLast one < 3"
    assert main_text.main_text(PAGE % f"<article>{body}</article>") == wanted
    long = " ".join(["text"] * 40)
    assert main_text.main_text(PAGE % f"<div><p>{long}</p><p>{long}</p></div>") == f"{long}\n{long}"
    assert [main_text.main_text(page) for page in (None, "", "<p>", "<!-- a", "<a title='x", "plain")] == ["", "", "", "", "<a title='x", "plain"]


def test_main_text_inside_elements_named_like_asides():
    long = " ".join(["text"] * 40)
    for name in ("main", "article"):
        assert main_text.main_text(PAGE % f'<div class="content-sidebar-wrap"><{name}><p>{long}</p></{name}><div class="sidebar">Other</div></div>') == long
    assert main_text.main_text(f'<body><div class="social-page"><p>{long}</p></div><div class="related">More</div></body>') == long
    related = '<section class="related"><article>Another story</article></section>'
    assert main_text.main_text(f"<article><p>{long}</p></article>{related}") == long


def test_asides_end_where_html_implies_it():
    long = " ".join(["text"] * 40)
    assert main_text.main_text(f'<main><ul><li class="share">Share<li>One</ul><p class="notice">Old page<p>{long}</main>') == f"One\n{long}"
    assert main_text.main_text(f'<main><div><p class="notice">Old page</div>{long}</main>') == long


def test_short_paragraphs_within_the_main_text_are_kept():
    long = " ".join(["text"] * 40)
    paragraphs = [long, "Short.", "Yes.", "No.", long]
    assert main_text.main_text("".join(f"<div><div><p>{text}</p></div></div>" for text in paragraphs)) == "\n".join(paragraphs)
    advert = '<div class="ad">Buy</div>' * 4
    assert main_text.main_text(f"<p>{long}</p>{advert}<p>Short.</p>{advert}<p>{long}</p>") == f"{long}\nShort.\n{long}"


def test_main_text_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>", 5), (1, None, None, 5), (None, "", "", 5)], "page_id int, url string, html string, n_chars int")
    assert sorted((row.text, row.n_chars) for row in main_text.extract_main_text(pages).collect()) == [("", 0), ("", 0), ("a", 1)]


def test_main_text_keeps_what_only_resembles_an_aside():
    kept = '<h2 class="share-price">Share price</h2><p class="notice-period">Notice period</p>'
    gone = '<div class="share-buttons">Post</div><p class="ad">Buy</p><div class="comment-body">Nice</div><div class="top_banner2">Buy</div>'
    assert main_text.main_text(f"<article><p>One</p>{kept}{gone}</article>") == "One\nShare price\nNotice period"
    long = " ".join(["text"] * 40)
    menu = '<ul><li><a href="/">Home</a></li></ul>'
    linked = f'{menu}<p>{long}</p><p><a href="/x">All about it</a></p><p>{long}</p>' + '<div class="ad">Buy</div>' * 3 + "<p>The end.</p>"
    assert main_text.main_text(linked + menu) == f"{long}\nAll about it\n{long}\nThe end."


@pytest.mark.parametrize("tag", ['<a href="x ', "<a title='x>a b \"", "<a \"'>", "<!-- ", "< ", "<p class=x"])
def test_main_text_of_a_page_full_of_broken_tags(tag):
    began = time.process_time()
    main_text.main_text("<p>Text</p>" + tag * (1_000_000 // len(tag)))
    assert time.process_time() - began < 10


def test_long_white_space_is_one_word():
    encoder, whole, _ = token_counts._encoding(open(token_counts.ranks_path(), "rb").read())
    chooser = random.Random(7)
    for _ in range(2000):
        text = "".join(chooser.choices(" \n\t\x1c\u3000a1.", weights=[9, 2, 2, 1, 1, 2, 1, 1], k=30))
        assert token_counts.encode(text, encoder, whole, re.compile(r"[^\S\x1c-\x1f]{3,}")) == encoder.encode_ordinary(text)


def test_token_counts_equal_plain_counting(spark):
    encoder, *_ = token_counts._encoding(open(token_counts.ranks_path(), "rb").read())
    texts = ["one\ntwo  é\U0001d54f\n\n\n three\n", "\n\n", prose(8, 60).replace("7", "\n"), "a" + " " * 3_000_000 + "b"]
    rows = token_counts.section_token_counts(table(spark, texts), token_counts.ranks_path()).where("doc_id > 1").collect()
    for doc_id, text in list(enumerate(texts, 1))[1:]:
        found = sorted((row.section, row.begin, row.end, row.n_tokens) for row in rows if row.doc_id == doc_id)
        lines = text.splitlines(keepends=True)
        assert [text[begin:end] for _, begin, end, _ in found] == lines
        if len(text) > 1_000_000:
            assert found[0][3] > 1
            continue
        # byte by byte: each token counts in the line with most of its bytes, in the earlier one if two hold as many
        owner = [line for line, part in enumerate(lines) for _ in part.encode()]
        counts, place = [0] * len(lines), 0
        for token in encoder.encode_ordinary(text):
            held = owner[place : place + len(encoder.decode_single_token_bytes(token))]
            counts[max(sorted(set(held)), key=held.count)] += 1
            place += len(held)
        assert [n for *_, n in found] == counts


def test_benchmark_items_of_every_length_are_found():
    chooser = random.Random(9)
    for length in range(1, 61):
        item = "".join(chooser.choices("abcdefghijklmnop", k=length))
        indexes = contamination.item_indexes([(length, item)])
        for edits in range(length // 10 + 2):
            changed = list(item)
            for place in chooser.sample(range(length), min(edits, length)):
                changed[place] = chooser.choice(["", "z", "yz"])
            text = "qrstu " + "".join(changed) + " vwxqrs"
            nearest = plain_distance(item, text)
            found = contamination.find_items(indexes, text)
            assert bool(found) == (nearest <= length // 10)
            assert not found or min(match[3] for match in found) == nearest


def test_license_with_the_largest_saving_counts():
    names = lambda text, *notices: [notice[0] for notice in licenses.find_notices(text, *notices)]
    # Made-up notices: the first covers more of the text, the second saves more because its words are rarer.
    notices = (("A", "licensed " + "to all " * 6 + "of us"), ("B", "licensed to quixotic zephyr vortex jackdaws sphinx"))
    text = "licensed " + "to all " * 6 + "of us"
    assert names(text, notices) == ["A"]
    both = "to all to all to all to all to all to all of us, licensed to quixotic zephyr vortex jackdaws sphinx"
    assert names(both, notices) == ["B"]


@pytest.mark.parametrize("denied", ["not licensed under", "isn't released under", "never been released under", "no longer licensed under"])
def test_denied_notices_are_passed_over(denied):
    text = f"This work is {denied} the MIT License. Licensed under CC BY 4.0"
    assert [notice[0] for notice in licenses.find_notices(text)] == ["CC-BY-4.0"]
