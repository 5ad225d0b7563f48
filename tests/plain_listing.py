"""A plain-Python listing-table extractor on the standard html.parser, written from the listing rules."""

import html
from html.parser import HTMLParser

CLASS = "table table-text table-text-left custom-border"


class _Listing(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0          # >0 while inside the chosen table
        self.done = False
        self.rows = []
        self.cells = None
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif dict(attrs).get("class") == CLASS:
                self.depth = 1
            return
        if not self.depth:
            return
        if tag == "tr":
            self._close_row()
            self.cells = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.cells is not None and tag == "td":
                self.cell = []

    def handle_endtag(self, tag):
        if not self.depth or self.done:
            return
        if tag == "table":
            self.depth -= 1
            if not self.depth:
                self._close_row()
                self.done = True
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None:
            self.cells.append("".join(self.cell))
            self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.cells is not None:
            self.rows.append(self.cells)
            self.cells = None


def extract(page_html):
    """[(row_no, name, code, ticker)] of the first listing table; the first row is skipped."""
    if page_html is None:
        return []
    parser = _Listing()
    parser.feed(page_html)
    parser.close()
    parser._close_row()
    out = []
    for i, cells in enumerate(parser.rows):
        if i == 0 or len(cells) < 3:
            continue
        out.append((i, cells[0], cells[1], cells[2]))
    return out


def unescape(text):
    return html.unescape(text)
