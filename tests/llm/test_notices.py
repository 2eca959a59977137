"""License notices as source files and web pages hold them."""

import pyarrow as pa
import pytest

from flowsight.llm.licenses import Scanner

GPL_HEADER = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""


@pytest.mark.parametrize("text, labels", [
    (GPL_HEADER, "gpl-3"), (GPL_HEADER.replace(" * ", "# ").replace("\n", "\r\n"), "gpl-3"),
    ("Licensed under the\n        GNU General Public License v3", "gpl-3"), ("for use under CC BY-SA 4.0.", "cc-by-sa"),
    ("Released under the GNU General Public License version 2 or the MIT license.", "gpl-2,mit"),
    ("a compact disc license under the table, published mit Liebe", ""),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.\n"
     "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n", "apache-2")])
def test_notices(text, labels):
    far = "word " * 200
    for whole in (text, f"{far}\n{text}\n{far}"):
        assert Scanner({}).scan(pa.array([whole])).to_pylist()[0]["labels"] == labels
