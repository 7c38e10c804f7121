"""Templates for common licenses by SPDX identifier: full texts, notices and names.

Full texts are stored in ``license_texts`` as published by their stewards; add a file there to add a template.
Variable parts are marked with placeholders such as ``<<holder>>``.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

# Template kinds: the full license text, a notice that a work is licensed under it, and its name alone.
TEXT = "text"
NOTICE = "notice"
MENTION = "mention"

PLACEHOLDER_PATTERN = "<<[^<>]*>>"


class Template(NamedTuple):
    """A license text, notice or name to match documents against."""

    license: str
    text: str
    kind: str = TEXT


_VERSIONED_NAMES = {
    "AGPL-3.0": "GNU Affero General Public License",
    "Apache-2.0": "Apache License",
    "BSL-1.0": "Boost Software License",
    "EPL-1.0": "Eclipse Public License",
    "EPL-2.0": "Eclipse Public License",
    "GFDL-1.2": "GNU Free Documentation License",
    "GFDL-1.3": "GNU Free Documentation License",
    "GPL-1.0": "GNU General Public License",
    "GPL-2.0": "GNU General Public License",
    "GPL-3.0": "GNU General Public License",
    "LGPL-2.0": "GNU Library General Public License",
    "LGPL-2.1": "GNU Lesser General Public License",
    "LGPL-3.0": "GNU Lesser General Public License",
    "MPL-1.1": "Mozilla Public License",
    "MPL-2.0": "Mozilla Public License",
}
_OTHER_NAMES = {
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0 Universal",
    "ISC": "the ISC License",
    "MIT": "the MIT License",
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License"
)


def _load_text_templates() -> Iterator[Template]:
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    ):
        yield Template(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))


def _iter_license_names() -> Iterator[tuple[str, str]]:
    yield from _OTHER_NAMES.items()
    for spdx, name in _VERSIONED_NAMES.items():
        version = spdx.partition("-")[2].removesuffix(".0")
        yield from (
            (spdx, f"{name} {prefix}{version}")
            for prefix in ("version ", "v. ", "v", "")
        )
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        yield from (
            (f"CC-{code}-4.0", f"{name} 4.0")
            for name in (f"CC {code}", f"Creative Commons {terms}")
        )


def _build_statement_templates() -> Iterator[Template]:
    yield Template("LicenseRef-All-Rights-Reserved", "All rights reserved", MENTION)
    for spdx, name in _iter_license_names():
        yield Template(spdx, name, MENTION)
        for grant in ("under", "under the", "the terms of the"):
            yield Template(spdx, f"{grant} {name.removeprefix('the ')}", NOTICE)
    for spdx, name in _VERSIONED_NAMES.items():
        if "GPL" in spdx:
            version = spdx.partition("-")[2].removesuffix(".0")
            yield Template(spdx, _GNU_HEADER.format(name=name, version=version), NOTICE)


def _with_spdx_tags(*templates: Template) -> tuple[Template, ...]:
    licenses = sorted({template.license for template in templates})
    return *templates, *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}", NOTICE) for spdx in licenses
    )


TEMPLATES = _with_spdx_tags(*_load_text_templates(), *_build_statement_templates())
