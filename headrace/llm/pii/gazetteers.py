"""Gazetteers (word lists) that the labeling functions match against candidate spans and their context."""

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Bob Camille Carlos Carmen Catherine
    Charles Christian Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel Isabelle
    Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa
    Louis Lucía Luis Lukas Manuel Margaret Maria María Marie Mark Martin Mary Matthew Michael Michel Miguel Monika Nancy
    Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sandra Sarah
    Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García Gómez González
    Harris Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy Lopez López Martin Martinez Martínez Meyer Miller
    Moore Moreau Müller Pérez Petit Robinson Rodriguez Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson
    Wagner Walker Weber Williams Wilson
""".split()

# Capitalised words indicating that a name refers to an object, organisation or location rather than a person.
NON_PERSON_WORDS = """
    Agreement Association Avenue Bank Church City College Commons Company Corporation County Department Foundation
    General Group Hospital Inc Institute International Island Lake License Licence Ltd Museum National New Office Park
    Public Republic Reserved River Road School Software States Street The United University Version
""".split()

# Titles and other cue words that precede a person's name. They are not part of the name.
NAME_CUES = """
    Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Dear Contact Name Named Nom Nombre Signed
    Regards Sincerely Patient Customer
""".split()

STREET_TYPES = "Street St Avenue Ave Road Rd Lane Ln Boulevard Blvd Drive Court Place Square Terrace Way".split()

TOP_LEVEL_DOMAINS = "com org net edu gov info io eu at au be br ca ch cn de es fr in it jp mx nl pl ru uk us".split()

# Card number (IIN) prefixes of the major card networks.
CARD_PREFIXES = "22 23 24 25 26 27 34 35 36 37 4 51 52 53 54 55 6011 62 65".split()

CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 64 65 81 82 86 90 91 351 353".split()

IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE".split()
)

# API key and access token prefixes of well-known services.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-".split()
)

# Cue words that precede a non-personal identifier, such as an order number or commit hash.
NON_PII_CUES = """
    build checksum commit digest doi hash invoice isbn issn item md5 model order part ref release revision serial sha1
    sha256 sku ticket tracking uuid version
""".split()
