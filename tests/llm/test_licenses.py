"""Notices as people write them, found in full texts with line ends, comment signs and other words around."""

import textwrap

import pytest

from pennant.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
# The people and years are made up.
WHOLE = {"MIT": (MIT, ["MIT"]), "BSD": (BSD, ["BSD", "BSD-3-Clause"]), "Apache": (APACHE, ["Apache-2.0"]), "GPL": (GPL, ["GPL-3.0-or-later"])}


@pytest.mark.parametrize("name", WHOLE)
@pytest.mark.parametrize("width,sign", [(10_000, ""), (60, ""), (72, "# "), (50, " * ")])
def test_usual_notices(name, width, sign):
    text, expected = WHOLE[name]
    lines = textwrap.wrap(f"Copyright 2021 Some Body. {' '.join(text.split())}", width)
    file = "Some words before.\n\n" + "\n".join(sign + line for line in lines) + "\n\nimport something"
    assert [n[2] for n in licenses.notices(file)] == expected


def test_templates_in_another_language():
    templates = (("frei", "Dieses Werk darf ohne Erlaubnis kopiert und verändert werden."), ("eng", "Jede Nutzung dieses Werks ist untersagt."))
    text = "Ein Brief.\nDieses Werk darf ohne unsere Erlaubnis kopiert und verändert werden. Viele Grüße"
    ((start, length, name, saving, missing, added),) = licenses.notices(text, templates)
    assert (name, missing, added) == ("frei", [], ["unsere"]) and saving > 0
    assert text[start : start + length] == "Dieses Werk darf ohne unsere Erlaubnis kopiert und verändert werden."


def test_savings_decide_which_wordings_are_compared(monkeypatch):
    words = "this work is licensed under the gnu general public license version 2".split()
    saved = licenses.savings(words, licenses.TEMPLATES)
    names = [name for name, _ in licenses.TEMPLATES]
    assert names[saved.index(max(saved))] == "GPL-2.0"
    compared = []
    plain = licenses.differences
    monkeypatch.setattr(licenses, "differences", lambda wording, *rest: compared.append(wording) or plain(wording, *rest))
    assert licenses.identify(words)[2] == "GPL-2.0"
    assert 1 <= len(compared) < len(names) / 2
    # With the sizes turned round, the right wording isn't compared and the notice isn't found.
    monkeypatch.setattr(licenses, "savings", lambda *_: [0.9 if s < max(saved) / 2 else 0.1 for s in saved])
    assert licenses.identify(words) is None


def test_letters_that_grow_when_lower_cased():
    text = "İİİ\nAll rights reserved."
    assert [(text[s : s + n], name) for s, n, name, *_ in licenses.notices(text)] == [("All rights reserved.", "all-rights-reserved")]
