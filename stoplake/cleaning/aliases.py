"""Mappings from officer-entered vehicle abbreviations to the canonical names used in reports."""

# Vehicle makes.
MAKE_ALIASES = {
    "ACUR": "ACURA",
    "BENT": "BENTLEY",
    "BENZ": "MERCEDES-BENZ",
    "BUIC": "BUICK",
    "CADI": "CADILLAC",
    "CHEV": "CHEVROLET",
    "CHEVY": "CHEVROLET",
    "CHRY": "CHRYSLER",
    "DAEW": "DAEWOO",
    "DODG": "DODGE",
    "FERR": "FERRARI",
    "HIUM": "HUMMER",
    "HOND": "HONDA",
    "HUMM": "HUMMER",
    "HYUN": "HYUNDAI",
    "INFI": "INFINITI",
    "ISUZ": "ISUZU",
    "KIAM": "KIA",
    "LAMB": "LAMBORGHINI",
    "LEXU": "LEXUS",
    "LINC": "LINCOLN",
    "MASE": "MASERATI",
    "MAZD": "MAZDA",
    "MERC": "MERCURY",
    "MERZ": "MERCEDES-BENZ",
    "MITS": "MITSUBISHI",
    "NISA": "NISSAN",
    "NISS": "NISSAN",
    "OLDS": "OLDSMOBILE",
    "PANA": "PANAMERA",
    "PONT": "PONTIAC",
    "PORS": "PORSCHE",
    "ROLL": "ROLLS-ROYCE",
    "SATU": "SATURN",
    "STER": "STERLING",
    "SUBA": "SUBARU",
    "SUZI": "SUZUKI",
    "TOYO": "TOYOTA",
    "TOYT": "TOYOTA",
    "VOLK": "VOLKSWAGEN",
    "VOLV": "VOLVO",
    "VW": "VOLKSWAGEN",
}

# Vehicle colours.
COLOR_ALIASES = {
    "BGE": "BEIGE",
    "BLK": "BLACK",
    "BLU": "BLUE",
    "BRN": "BROWN",
    "CPR": "COPPER",
    "CRM": "CREAM",
    "GLD": "GOLD",
    "GRA": "GRAY",
    "GRN": "GREEN",
    "GRY": "GRAY",
    "MAR": "MAROON",
    "NAT": "NATURAL",
    "ORG": "ORANGE",
    "PNK": "PINK",
    "PRP": "PURPLE",
    "SIL": "SILVER",
    "WHI": "WHITE",
    "WHT": "WHITE",
    "YEL": "YELLOW",
}

# Upper-case placeholders for an unrecorded colour or race.
UNKNOWN_COLORS = ("N/A", "UN")
UNKNOWN_RACES = ("", "NAN", "U", "UNKNOWN")

# Lower-case boolean strings accepted in raw exports.
TRUE_VALUES = ("yes", "y", "true", "1")
FALSE_VALUES = ("no", "n", "false", "0")

# Search field values treated as blank after trimming.
BLANK_SEARCH_RESULTS = ("", "nan")
