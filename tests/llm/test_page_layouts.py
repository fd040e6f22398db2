"""Pages whose class names or declarations are easily misread."""

import pytest

from barlake.llm import main_text

BODY = "This paragraph was written for the test and is long enough to be read as the text of an article. " * 4


@pytest.mark.parametrize("name", ["elementor-widget elementor-widget-text-editor", "no-sidebar", "content has-sidebar"])
def test_names_of_the_layout_keep_the_article(name):
    html = f'<html><body><div class="sidebar">Other pages</div><div class="{name}"><p>{BODY}</p></div><div class="widget">Buy</div></body></html>'
    assert main_text.main_text(html) == BODY.strip()


@pytest.mark.parametrize("start", ["<![foo]>", "<![if IE]>", "<![CDATA[x]]>", "<!x>", "<!-- a"])
def test_malformed_declarations_stop_nothing(start):
    assert BODY.strip() in main_text.main_text(f"<p>{BODY}</p>{start}")
    assert main_text.main_text("<p>a<![ x") is not None
