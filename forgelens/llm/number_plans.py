"""IBAN and phone number lengths by country."""

# Countries in the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Calling codes outside North America (ITU-T E.164): known one- and two-digit codes, falling back to any three-digit code.
CALLING_CODE = r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d"

# Calling codes keyed by the typical minimum length of the national number, followed by the default for unlisted codes.
NATIONAL_DIGITS = {
    6: "298 299 376",
    7: "354 372 423 501 507 673 679 960",
    9: "27 31 33 34 40 41 48 61 351 380 420 421",
    10: "7 30 44 52 54 55 57 86 90 91",
}
USUAL_NATIONAL_DIGITS = 8
