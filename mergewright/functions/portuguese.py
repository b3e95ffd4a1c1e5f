"""Portuguese stop words and a stemmer.

The stemmer reduces plurals as RSLP does (Orengo and Huyck, 2001) and then removes one ending by the
regions of the Snowball algorithm (Porter, 2001). It works without accents, as people often type.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

_ACCENTED = "áàâãéêíóôõúüç"
_PLAIN = "aaaaeeiooouuc"

# A stressed last syllable in s is a singular, as in mês, país and gás; -rás is a future.
_STRESSED_S = "(?:ê|ê|í|í|(?<!r)(?:á|á))s$"

# Alemã and irmãs are the feminine of words in -ão.
_NASAL_FEMININE = "(?<=..)(?:ã|a\u0303)s?$"

# Plural endings and the singular ending of each. At most one applies.
_PLURAL_RULES = {
    "[ao]es": "ao",
    "([aeo]|(?<![gq])u)is": "$1l",
    "([^aeiou])is": "$1il",
    "ns": "m",
    "([rz])es": "$1",
    "s": "",
}

# The start of a word up to each region in which endings may be removed.
_BEFORE_R1 = "[^aeiou]*+[aeiou]++[^aeiou]"
_BEFORE_R2 = _BEFORE_R1 * 2
# After an initial vowel this region starts earlier than in Snowball, which leaves usar and abrir whole.
_BEFORE_RV = "(?>[aeiou]++[^aeiou]++|[^aeiou]{2,}+[aeiou]|[^aeiou][aeiou].)"

# Endings that derive nouns and adjectives, in the singular.
_DERIVATIONAL_SUFFIXES = """eza ic[oa] ismo [ai]vel ista os[oa] adora? ante anci?a mente
    (?:abil|ic|iv)?idade (?:at)?iv[oa]""".split()
# Nouns of action, then verb forms by tense, without a final s.
_VERB_SUFFIXES = """[ai]cao [ai]mento
    [aei]r [aei]ndo [ai]d[oa]
    [aei]mo [ae]m
    ei [aei]ste ou eu iu [aei]ram
    (?:av|i)a(?:mo?)?
    [aei]r(?:ei|a|amo|emo|ao|em|mo) [aei]ria(?:mo?)? [aei]sse(?:mo?)?""".split()

_SUFFIX_PATTERN = "|".join(
    [
        f"({_BEFORE_R1}.*?)amente",
        f"({_BEFORE_R2}.*?)(?:{'|'.join(_DERIVATIONAL_SUFFIXES)})",
        f"({_BEFORE_RV}.*?)(?:{'|'.join(_VERB_SUFFIXES)}|i?[aeo]|i)",
    ]
)


def stop_words() -> list[str]:
    """Articles, pronouns and the like, in lower case."""
    return StopWordsRemover.loadDefaultStopWords("portuguese")


def fold_case_and_accents(text: Column) -> Column:
    """Lower-case text without its Portuguese accents, whether they are composed or not."""
    return translate(regexp_replace(text, r"\p{M}+", ""), _ACCENTED, _PLAIN)


def stem(word: Column) -> Column:
    """A lower-case word without its accents, its plural, and one ending of derivation, tense or gender."""
    singular = fold_case_and_accents(
        regexp_replace(regexp_replace(word, _STRESSED_S, "$0e"), _NASAL_FEMININE, "ao")
    )
    for plural, ending in _PLURAL_RULES.items():
        singular = regexp_replace(singular, f"(?<=..){plural}$", ending)
    masculine = regexp_replace(singular, "(?<=..)eia$", "eu")
    shortened = regexp_replace(masculine, f"^(?:{_SUFFIX_PATTERN})$", "$1$2$3")
    # A hard c or g is spelled qu or gu before e, as in apliquei and entreguei.
    shortened = regexp_replace(regexp_replace(shortened, "qu$", "c"), "gu$", "g")
    # Identifica and incentiva look like adjectives, so their verbs' other forms must lose as much.
    shortened = regexp_replace(shortened, f"^({_BEFORE_R2}.*?)(?:ic|(?:at)?iv)$", "$1")
    # Lidera and negocia look as if they had longer endings, so liderar and negociar must lose as much.
    shortened = regexp_replace(shortened, f"^({_BEFORE_RV}.*?)(?:[aei]r|i)$", "$1")
    # The plural -eis stands for both -el and -il.
    return regexp_replace(shortened, "(?<=..)il$", "el")
