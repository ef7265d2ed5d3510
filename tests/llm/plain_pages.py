"""Random HTML generators that compute their expected rendering without parsing the markup."""

from dataclasses import dataclass, field
from itertools import count, product

TAGS = ["div", "span", "section"]
SIMPLE_SELECTORS = [
    ".a",
    ".b",
    "#x",
    "[hidden]",
    ":first-child",
    ":last-child",
    ":not(.a)",
]
DECLARATIONS = [
    *(("display", value) for value in ("none", "block", "inline")),
    *(("visibility", value) for value in ("hidden", "visible", "inherit")),
]


@dataclass(eq=False)
class Node:
    tag: str
    marks: set
    style: list
    word: str
    parent: "Node | None"
    children: list = field(default_factory=list)

    def has(self, simple_selector):
        siblings = self.parent.children if self.parent else [self]
        return {
            ":first-child": siblings[0] is self,
            ":last-child": siblings[-1] is self,
            ":not(.a)": ".a" not in self.marks,
        }.get(simple_selector, simple_selector in {"*", self.tag, *self.marks})

    def related(self, combinator):
        if not self.parent:
            return []
        previous_siblings = self.parent.children[: self.parent.children.index(self)]
        ancestors = [self.parent, *self.parent.related(" ")]
        return {
            " ": ancestors,
            ">": ancestors[:1],
            "~": previous_siblings,
            "+": previous_siblings[-1:],
        }[combinator]

    def matches(self, selector):
        *prefix, (combinator, compound) = selector
        return all(map(self.has, compound)) and (
            not prefix
            or any(other.matches(prefix) for other in self.related(combinator))
        )


class StyledPage:
    """A random DOM tree under ``main``, one word per node, with stylesheets before and after it."""

    def __init__(self, rng):
        def random_declarations(n):
            return [(*rng.choice(DECLARATIONS), rng.random() < 0.15) for _ in range(n)]

        def random_compound(tags):
            return [
                rng.choice(tags),
                *rng.sample(SIMPLE_SELECTORS, rng.choice([0, 0, 1, 2])),
            ]

        def random_selector():
            suffix = [
                (rng.choice("  >+~"), random_compound([*TAGS, "*"])) for _ in range(2)
            ]
            return [("", random_compound(TAGS)), *suffix[: rng.randint(0, 2)]]

        self.rules = [
            (random_selector(), random_declarations(rng.randint(1, 2)))
            for _ in range(12)
        ]
        self.nodes = [Node("main", set(), [], "w0", None)]
        for index in range(1, 25):
            attributes = {attr for attr in SIMPLE_SELECTORS[:3] if rng.random() < 0.4}
            attributes |= {"[hidden]"} if rng.random() < 0.1 else set()
            style = random_declarations(rng.random() < 0.2)
            parent = rng.choice(self.nodes)
            parent.children.append(
                Node(rng.choice(TAGS), attributes, style, f"w{index}", parent)
            )
            self.nodes.append(parent.children[-1])

    def markup(self):
        def render_declarations(declarations):
            return ";".join(
                f"{name}:{value}{' !important' * important}"
                for name, value, important in declarations
            )

        def render_element(node):
            classes = " ".join(
                attr[1:] for attr in sorted(node.marks) if attr[0] == "."
            )
            other_attrs = " id=x" * ("#x" in node.marks) + " hidden" * (
                "[hidden]" in node.marks
            )
            start_tag = f"<{node.tag} class='{classes}' style='{render_declarations(node.style)}'{other_attrs}>"
            return f"{start_tag} {node.word} {''.join(map(render_element, node.children))}</{node.tag}>"

        rules = [
            "".join(combinator + "".join(compound) for combinator, compound in selector)
            + f"{{{render_declarations(declarations)}}}"
            for selector, declarations in self.rules
        ]
        stylesheets = (
            f"<style>{' '.join(sheet_rules)}</style>"
            for sheet_rules in (rules[:6], rules[6:])
        )
        return render_element(self.nodes[0]).join(stylesheets)

    def value(self, node, property_name, default):
        def specificity(selector):
            simple_selectors = [
                simple for _, compound in selector for simple in compound
            ]
            return 0, *(
                sum(simple[0] in prefixes for simple in simple_selectors)
                for prefixes in ("#", ".[:", "ds")
            )

        matched_rules = [
            (specificity(selector), declarations)
            for selector, declarations in self.rules
            if node.matches(selector)
        ]
        best_priority = ()
        for rule_specificity, declarations in [*matched_rules, ((1,), node.style)]:
            for name, value, important in declarations:
                if (
                    name == property_name
                    and (important, rule_specificity) >= best_priority
                ):
                    best_priority = (important, rule_specificity)
                    default = value
        return default

    def visible_words(self, node=None, inherited="visible"):
        node = node or self.nodes[0]
        if (
            self.value(node, "display", "none" if "[hidden]" in node.marks else "")
            == "none"
        ):
            return []
        visibility = self.value(node, "visibility", "inherit").replace(
            "inherit", inherited
        )
        descendant_words = [
            word
            for child in node.children
            for word in self.visible_words(child, visibility)
        ]
        return [node.word] * (visibility == "visible") + descendant_words


def generate_html_table(rng):
    """Return a random table with row and column spans, and the grid columns of each cell's word."""
    markup = "<table>"
    columns_by_word = {}
    occupied = set()
    word_ids = count()
    for row in range(6):
        markup, column = markup + "<tr>", 0
        for _ in range(rng.randint(0, 4)):
            column = next(i for i in count(column) if (row, i) not in occupied)
            max_colspan = next(
                n for n in range(1, 4) if n == 3 or (row, column + n) in occupied
            )
            colspan = rng.randint(1, max_colspan)
            rowspan = rng.choice([0, 1, 1, 1, 2, 3])
            word = f"w{next(word_ids)}" + "x" * rng.randrange(12)
            columns_by_word[word] = range(column, column + colspan)
            occupied.update(
                product(range(row, row + (rowspan or 6)), columns_by_word[word])
            )
            markup += f"<td colspan={colspan} rowspan={rowspan}>{word}"
    return markup, columns_by_word
