"""Counts read off a molecule's SMILES text, without building the molecule."""

from __future__ import annotations

import re

from tabforge.shipping import ship_by_value

ship_by_value(__name__)

# Symbols of the chemical elements, by atomic number.
ELEMENTS = """
H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr Rb Sr Y Zr Nb Mo Tc Ru Rh
Pd Ag Cd In Sn Sb Te I Xe Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn Fr
Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og
""".split()
# Aromatic symbols that brackets may hold.
AROMATIC = ["b", "c", "n", "o", "p", "s", "se", "as"]

_SYMBOLS = "|".join(sorted(["\\*", *ELEMENTS, *AROMATIC], key=len, reverse=True))
_TOKEN = re.compile(rf"""
    \[\d*(?P<inner>{_SYMBOLS})(?:@[@A-Z\d]*)?(?:H\d*)?(?:\++|-+|[+-]\d+)?(?::\d+)?\]
  | (?P<atom>Cl|Br|[BCNOPSFI]|[bcnops]|\*)
  | (?P<ring>%\d\d|\d) | (?P<bond>[-=\#$:/\\]) | (?P<open>\() | (?P<close>\)) | (?P<dot>\.)""", re.X)

#: Columns of :func:`smiles_counts`.
COUNTS = "n_atoms long, n_bonds long, n_rings long, n_parts long, n_aromatic long"


def smiles_counts(text: str) -> tuple[int, int, int, int, int]:
    """Atoms, bonds, ring closures, parts and aromatic atoms as written; ``ValueError`` if the text is no SMILES.

    White space at the ends is ignored. Hydrogens are not added and valences not checked.
    """
    text, at = text.strip(), 0
    atoms = bonds = rings = aromatic = 0
    parts, last, waiting = 1, None, False  # the atom that the next one binds to; a bond symbol without its atom
    branches, open_rings = [], {}
    while at < len(text):
        token = _TOKEN.match(text, at)
        if not token:
            raise ValueError(f"unknown symbol at {at}")
        at, kind = token.end(), token.lastgroup
        if kind in ("inner", "atom"):
            atoms, bonds, aromatic = atoms + 1, bonds + (last is not None), aromatic + token[kind].islower()
            last, waiting = atoms, False
            continue
        if last is None or waiting and kind != "ring":
            raise ValueError(f"an atom is missing before {at}")
        if kind == "ring":
            number, waiting = int(token["ring"].lstrip("%")), False
            if number not in open_rings:
                open_rings[number] = last
            elif open_rings.pop(number) == last:
                raise ValueError("an atom closes a ring with itself")
            else:
                bonds, rings = bonds + 1, rings + 1
        elif kind == "bond":
            waiting = True
        elif kind == "open":
            branches.append((last, atoms))
        elif kind == "close":
            if not branches or branches[-1][1] == atoms:
                raise ValueError("an empty or unopened branch")
            last = branches.pop()[0]
        else:
            parts, last = parts + 1, None
    if last is None or waiting or branches or open_rings:
        raise ValueError("the text ends too early")
    return atoms, bonds, rings, parts, aromatic
