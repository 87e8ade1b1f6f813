"""Reference data on names, streets and scripts for PII detection and replacement."""

import unicodedata
from collections.abc import Mapping, Sequence

FEMALE, MALE = "female_name", "male_name"

GivenNames = Mapping[str, Sequence[str]]

# Common given names by gender, in Latin, Cyrillic and Greek script. Callers may pass longer lists.
GIVEN_NAMES: GivenNames = {
    FEMALE: """
        Alice Anna Barbara Elizabeth Emily Emma Jane Jennifer Jessica Laura Linda Margaret Mary Olivia Patricia
        Sarah Susan Claudia Julia Katharina Monika Petra Sabine Ursula Amélie Chloé Françoise Isabelle Marie Nathalie
        Sophie Ana Carmen Elena Isabel Lucía Maria María Sofía Agnieszka Katarzyna Małgorzata Zofia
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Αικατερίνη Βασιλική Ελένη Μαρία Σοφία
        """.split(),
    MALE: """
        Bob Charles Daniel David George James John Joseph Michael Paul Peter Richard Robert Thomas William
        Andreas Hans Jürgen Klaus Stefan Wolfgang Antoine François Jacques Jean Louis Nicolas Pierre Antonio Carlos
        Javier José Juan Luis Manuel Miguel Andrzej Jan Krzysztof Piotr Tomasz
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей Γεώργιος Δημήτριος Ιωάννης Νίκος Παύλος
        """.split(),
}

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Doña Pani Госпожа Κυρία".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Mr Sir Herr Herrn Monsieur Señor Sr Господин Κύριος".split(), MALE
    ),
    **dict.fromkeys("Dr Prof".split(), None),
}

# Particles that can appear within a person or street name. Preserved during replacement.
PARTICLES = "da de del della den der des di du la las le los van von zu".split()

# Street types, grouped by their position in an address. Preserved during replacement.
STREET_AFTER_NAME = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split()
STREET_AFTER_NUMBER = "avenue boulevard chemin impasse quai rue".split()
STREET_BEFORE_NAME = "Avenida Calle Paseo Plaza ulica ul".split()
STREET_ENDINGS = "allee gasse platz strasse straße weg".split()

# Gendered surname suffixes. The suffix is preserved and only the stem is replaced.
SURNAME_ENDINGS = tuple(
    "ska ski cka cki ová ова ева ина ская ов ев ин ский ος ου ης η".split()
)

# Per-script vowels and consonants for synthetic words, and suffixes for synthetic given names.
VOWELS = {"LATIN": "aeiou", "CYRILLIC": "аеиоу", "GREEK": "αειου"}
CONSONANTS = {
    "LATIN": "bcdfghjklmnprstvwz",
    "CYRILLIC": "бвгдзклмнпрстфх",
    "GREEK": "βγδθκλμνπρτφχ",
}
NAME_ENDINGS = {
    FEMALE: {"LATIN": "a", "CYRILLIC": "а", "GREEK": "α"},
    MALE: {"LATIN": "o", "CYRILLIC": "ий", "GREEK": "ος"},
}


def unicode_script(char: str) -> str:
    """Return the first word of a character's Unicode name, which for a letter is its script."""
    return unicodedata.name(char, "").partition(" ")[0]
