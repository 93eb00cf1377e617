"""Abusive texts, told by their words.

Two weak labellers look at a text: one at insults, the other at words of
contempt, which also have harmless uses and so weigh less.  Each alone is often
wrong; their evidence adds up.  The words are English, German, French and
Spanish; abuse in other words is not seen.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INSULTS = """
idiot idiots moron morons imbecile imbeciles scum scumbag scumbags loser losers bastard bastards bitch bitches asshole
assholes arsehole arseholes dickhead dickheads dumbass jackass cretin cretins halfwit halfwits dimwit dimwits wanker wankers
twat twats cunt cunts douchebag douchebags whore whores lowlife lowlifes motherfucker motherfuckers
idioten vollidiot vollidioten arschloch arschlöcher trottel schwachkopf depp deppen hurensohn miststück wichser schlampe
dummkopf abschaum drecksau
idiote idiotes imbécile imbéciles crétin crétins connard connards connasse salaud salauds salope salopes abruti abrutis enculé
enculés
idiota idiotas imbécil imbéciles gilipollas cabrón cabrones pendejo pendejos hijoputa puta putas escoria cretino cretinos
""".split()
CONTEMPT = """
stupid pathetic worthless disgusting dumb idiotic moronic retarded trash filth crap bullshit shit shitty fuck fucking clown
clowns fool fools repulsive despicable vile brainless braindead vermin
dumm dumme dummer dummes erbärmlich erbärmliche erbärmlicher widerlich widerliche widerlicher wertlos ekelhaft bescheuert
hirnlos scheiße versager
stupide stupides pathétique pathétiques minable minables dégoûtant dégoûtante débile débiles merde ordure ordures bouffon
estúpido estúpida estúpidos estúpidas patético patética asqueroso asquerosa mierda basura payaso payasos
""".split()
EVIDENCE = dict.fromkeys(CONTEMPT, 0.4) | dict.fromkeys(INSULTS, 1.0)

WORD = re.compile(r"[^\W\d_]+")
BLOCK = 1000  # words judged together: a long text cannot hide an abusive part
SHORT = 100  # words that a shorter text counts as, so that one word of contempt is not enough
EVEN = 0.005  # evidence per word at which a text is as likely abusive as not


def score_toxicity(text: str | None) -> float:
    """From 0, no abusive words, to 1; that of the worst block of a long text."""
    words = WORD.findall((text or "").lower())
    if EVIDENCE.keys().isdisjoint(words):
        return 0.0
    blocks = (words[start:start + BLOCK] for start in range(0, len(words), BLOCK))
    worst = max(sum(EVIDENCE.get(word, 0.0) for word in block) / max(SHORT, len(block)) for block in blocks)
    return worst / (worst + EVEN)


def toxicity(text: Column) -> Column:
    """The score of a text column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(score_toxicity).astype("float64")

    return score(F.coalesce(text, F.lit("")))
