"""Tests for HTML text extraction. All pages are synthetic, including the malformed ones."""

import random
import re

import pytest

from reelshelf.llm import jobs
from reelshelf.llm.html_text import extract_text, render
from tests.catalogs import create_df, sorted_tuples
from tests.llm import corpora

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  two <b>th</b>ree<p>Four<div>five</div><div>six</div>": (
        "Title\n\nOne two three\n\nFour\n\nfive\nsix"
    ),
    "a<br>b<br><br>c</br>d<p>e<br></p><p>f</p></p>": "a\nb\n\nc\nd\n\ne\n\nf",
    "<pre>\n x  y\n\n z\n</pre>after <span style='white-space: pre'>a  b</span>": " x  y\n\n z\n\nafter a  b",
    "a &amp; b &lt;c&gt; &copy d&nbsp;e &#x1F3AC; 1 < 2": "a & b <c> © d e 🎬 1 < 2",
    "<span style='display:block'>a</span><div style='display: inline'>b</div> c": "a\nb c",
    "x<blockquote><p>a<p>b</blockquote><dl><dt>term<dd>meaning<dt>next</dl>": (
        "x\n\n  a\n\n  b\n\nterm\n  meaning\nnext"
    ),
    "<b>a<p>b</b>c</p>d<h1>e<h2>f</h1>g": "a\n\nbc\n\nd\n\ne\n\nf\n\ng",
    "<select><option>a<option>b</select>": "a\nb",
}
LIST_CASES = {
    "x<ul><li>a<li>b<ol start=9><li>c<br>d<li hidden>h<li>e</ol><li></ul>y": (
        "x\n\n* a\n* b\n  9. c\n     d\n  10. e\n\ny"
    ),
    "<ol reversed><li>a<li>b<li value=7>c<li>d</ol>": "4. a\n3. b\n7. c\n6. d",
}
TABLE_CASES = {
    "<table><caption>Cast</caption><thead><tr><th>Name<th>Age<tbody><tr><td>Al<td>7<tr><td>星港星<td><td>x</table>": (
        "Cast\nName    Age\nAl      7\n星港星       x"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<br>c<td>d<td>y</table>": (
        "a  wide one  z\n   b  d      y\n   c"
    ),
    "<table>stray<tr hidden><td>h<tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f</table><td>g": (
        "stray\na  b   c  f\n   dd  e\n\ng"
    ),
}
HIDDEN_CONTENT_CASES = {
    "<head><title>t</title><script>s='</p>'</script><style>p{}</style><body>a<!-- c --><template><p>t</template>": "a",
    "<p hidden>h<p>a<i style='DISPLAY: none !important'>h</i><dialog>h</dialog><dialog open>b</dialog>": "a\n\nb",
    "<div style='visibility:hidden'>h<b style='visibility:visible'>a</b></div><i style='opacity:0'>h</i>": "a",
    "<style>/* } */ .x, i#y {display:none} @media print {.z {display:none}}</style>"
    "<b class='w x'>h</b><i id=y>h</i><b class=z>a</b> <b class=x style='display:inline'>b</b>": "a b",
    "<span hidden>h<div>h</span></div>a<svg><title>h</title><path/><text>b</text></svg><script/>c": "abc",
}
CSS_CASCADE_CASES = {
    "<style>.tab{display:none}.tab.active{display:block}</style><p class='tab active'>a<p class=tab>h": "a",
    "<style>.off{display:none}.on{display:block}</style><p class='on off'>a": "a",
    "<style>.nav .sub, b>i {display:none}</style><p class=nav><u><s class=sub>h</s></u><b><i>h</i><u><i>a": "a",
    "<style>p{display:none!important}#x{display:block}</style>a<p id=x style='display:block'>h": "a",
    "<details><summary>a</summary>h<summary>h</summary></details><details open><summary>b</summary>c": "a\nb\nc",
    "<style>p:hover, p::after, p:not(:hover), > p, p > {display:none} [hidden]{display:inline}</style><p hidden>a": "a",
    "<html class=old><style>@media screen {.old b{opacity:0.00}} @media (max-width:9px) {i{display:none}}</style>"
    "<b>h</b><i>a</i>": "a",
    "<style>tbody > tr:first-child, .sm\\:off, [title='a, b'] {display:none}</style>"
    "<table><tr><td>h<tr><td>a<td class=sm:off>h<td title='a, b'>h": "a",
    "<div>" * 3_000
    + "<div hidden><p>h</div><table><tr><td>a<td>b<tr><td>c<td>d": "a  b\nc  d",
}


@pytest.mark.parametrize(
    ("html", "text"),
    (
        LAYOUT_CASES
        | LIST_CASES
        | TABLE_CASES
        | HIDDEN_CONTENT_CASES
        | CSS_CASCADE_CASES
    ).items(),
    ids=lambda x: x[:40],
)
def test_rendering(html, text):
    assert render(html) == text


def test_malformed_html_does_not_drop_or_duplicate_words():
    rng = random.Random(1)
    tags = "a b p div ul ol li table tr td th tbody caption h1 pre br dd blockquote select option body html".split()
    for _ in range(400):
        fragments = (
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)} rowspan={n % 3}> w{n} "
            for n in range(60)
        )
        assert sorted(re.findall(r"w\d+", render("".join(fragments)))) == sorted(
            f"w{n}" for n in range(60)
        )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<blockquote>", "<b>"]
)
def test_handles_deep_nesting(opening):
    assert render(f"{opening}x " * 1_500).count("x") == 1_500


@pytest.mark.parametrize(
    "piece",
    ["<tr><td rowspan=0>x", "<ul><li>x", "<td>x<table>", "<td colspan=999>x<br>x"],
)
def test_padding_grows_linearly_with_page_size(piece):
    shorter, longer = (render("<table>" + piece * n) for n in (1_000, 2_000))
    assert longer.count("x") == 2_000 * piece.count("x") and len(longer) < 2.1 * len(
        shorter
    )


class Node:
    """A random HTML element that computes its visibility by brute-force matching of every CSS rule."""

    def __init__(self, rng: random.Random, number: int, parent: "Node | None"):
        self.tag = rng.choice(TAGS)
        self.word = f"w{number}"
        self.parent = parent
        self.children = []
        self.classes = rng.sample("abc", rng.randrange(3))
        self.id = rng.choice("xyz")
        self.hidden = rng.random() < 0.1
        self.own = (
            random_declaration(rng) if rng.random() < 0.2 else ("color", "red", False)
        )
        self.siblings = parent.children if parent else []
        self.earlier = self.siblings[::-1]
        self.ancestors = [parent, *parent.ancestors] if parent else []
        self.siblings.append(self)

    def html(self) -> str:
        attributes = (
            f"class='{' '.join(self.classes)}' id={self.id} style='{as_css(self.own)}'"
        )
        attributes += " hidden" * self.hidden
        return f"<{self.tag} {attributes}> {self.word} {''.join(map(Node.html, self.children))}</{self.tag}>"

    def fits(self, selector: list) -> bool:
        *prefix, (combinator, simple_selectors) = selector
        matched = {
            self.tag,
            f"#{self.id}",
            *(f".{name}" for name in self.classes),
            "[hidden]" * self.hidden,
        }
        matched |= {
            ":first-child" * (not self.earlier),
            ":last-child" * (self is self.siblings[-1]),
        }
        matched |= {"[id]", ":not(.a)" * ("a" not in self.classes)}
        candidates = {
            " ": self.ancestors,
            ">": self.ancestors[:1],
            "~": self.earlier,
            "+": self.earlier[:1],
        }[combinator]
        return matched >= set(simple_selectors) and (
            not prefix or any(node.fits(prefix) for node in candidates)
        )

    def value(self, property_name: str, rules: list) -> str | None:
        candidates = [(self.own[2], [9], 0, self.own[1])] * (
            self.own[0] == property_name
        )
        for source_order, (
            selector,
            (declared_property, value, important),
        ) in enumerate(rules):
            if declared_property == property_name and self.fits(selector):
                first_chars = [
                    simple[0]
                    for _, simple_selectors in selector
                    for simple in simple_selectors
                ]
                specificity = [
                    sum(char in kind for char in first_chars)
                    for kind in ("#", ".[:", "ds")
                ]
                candidates.append((important, specificity, source_order, value))
        return max(candidates)[-1] if candidates else None

    def shown(self, rules: list, visibility: str = "visible") -> list[str]:
        if (self.value("display", rules) or "none" * self.hidden) == "none":
            return []
        visibility = self.value("visibility", rules) or visibility
        descendant_words = [
            word for child in self.children for word in child.shown(rules, visibility)
        ]
        return [self.word] * (visibility == "visible") + descendant_words


TAGS = ["div", "span", "section"]
SIMPLE_SELECTORS = [
    ".a",
    ".b",
    ".c",
    "#x",
    "[id]",
    "[hidden]",
    ":first-child",
    ":last-child",
    ":not(.a)",
]


def random_declaration(rng: random.Random) -> tuple[str, str, bool]:
    choices = [
        ("display", "none"),
        ("display", "block"),
        ("visibility", "hidden"),
        ("visibility", "visible"),
    ]
    return *rng.choice(choices), rng.random() < 0.2


def as_css(declaration: tuple[str, str, bool]) -> str:
    return f"{declaration[0]}: {declaration[1]}{' !important' * declaration[2]}"


def test_random_pages_match_brute_force_css_cascade():
    rng = random.Random(2)

    def random_compound_selector() -> tuple[str, list[str]]:
        return rng.choice("  >+~"), [
            rng.choice([*TAGS, "[id]"]),
            *rng.sample(SIMPLE_SELECTORS, rng.choice([0, 1, 1, 2])),
        ]

    for _ in range(500):
        nodes = [Node(rng, 0, None)]
        while len(nodes) < 25:
            nodes.append(Node(rng, len(nodes), rng.choice(nodes)))
        rules = [
            (
                [random_compound_selector() for _ in range(rng.randint(1, 3))],
                random_declaration(rng),
            )
            for _ in range(12)
        ]
        selectors = (
            "".join(
                combinator + "".join(simple_selectors)
                for combinator, simple_selectors in selector
            )[1:]
            for selector, _ in rules
        )
        stylesheet = "".join(
            f"{selector} {{{as_css(declaration)}}}"
            for selector, (_, declaration) in zip(selectors, rules)
        )
        assert render(
            f"<style>{stylesheet}</style><main>{nodes[0].html()}"
        ).split() == nodes[0].shown(rules)


def test_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<![x[<a b='"),
        (4, "<p>" + "é " * 300_000),
        (None, "<p>a"),
    ]
    pages = corpora.with_conflicting_columns(
        create_df(spark, "page_id long, html string", rows), "text"
    )
    result = extract_text(pages)
    corpora.assert_columns_preserved(result, pages, "text")
    expected = [
        (None, "a"),
        (None, "a"),
        (1, None),
        (2, ""),
        (3, ""),
        (4, " ".join("é" * 300_000)),
    ]
    assert sorted_tuples(result, "page_id", "text") == expected
    assert extract_text(pages.limit(0)).isEmpty()


def test_sample_pages_keep_menu_and_footer_but_drop_scripts_and_styles(
    spark, small_dir
):
    texts = [row.text for row in jobs.page_texts(spark, small_dir).collect()]
    assert texts and all(text.startswith("* ") and "©" in text for text in texts)
    assert not any(code in text for text in texts for code in ("track(", "margin:"))
