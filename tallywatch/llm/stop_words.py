"""Stop words: function words that are frequent in prose but rare in menus and labels."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliaries in each language.
_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen
        einer er es für hat ich im in ist mit nach nicht noch oder sich sie sind um und von vor war
        werden wie wir wird zu zum zur""",
    "en": """a about after all also an and are as at be been but by can for from had has have he
        her his i if in into is it its more not of on or our she so than that the their there they
        this to was we were what when which who will with would you your""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero por
        que se sin sobre son su sus un una y ya""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous
        on ou par pas plus pour que qui sa se son sont sur un une vous""",
    "it": "a al alla che con da dei del della di e è gli ha i il in la le nel non per si un una",
    "nl": "aan als bij dat de die een en er het in is maar met niet om ook op te van voor zijn",
    "pt": "a ao as com da das de do dos e é em mais na não no o os para por que se um uma",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
