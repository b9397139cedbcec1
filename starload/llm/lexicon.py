"""Default word lists for the operators. All are English or international, and deliberately short."""

# Common given names that are not also everyday words.
GIVEN_NAMES = tuple(
    """Adam Ahmed Alex Alice Amy Ana Andrew Anna Anne Antonio Barbara Ben Betty Bob Brian Carlos Carmen Carol Charles
    Chris Claire Daniel David Diana Elena Elizabeth Emily Emma Eric Fatima George Hans Helen Henry Isabel Ivan Jack
    James Jane Janet Jason Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Kate Kevin Laura Linda Lisa Lucy
    Luis Maria Marie Martin Mary Matthew Michael Mike Mohammed Nancy Natalia Olivia Omar Paul Pedro Peter Pierre Priya
    Rachel Richard Robert Sam Sara Sarah Sofia Sophie Steven Susan Thomas Tim Tom William""".split()
)
HONORIFICS = ("Mr", "Mrs", "Ms", "Dr", "Prof")

NUMBER_WORDS = tuple(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()
)

# Units of length, mass, volume, time and currency: names with regular plurals, then other forms and abbreviations.
_UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram
    kilogram ounce pound ton liter litre gallon second minute hour day week month year cent dollar euro
    degree""".split()
_UNIT_FORMS = "inch inches foot feet mm cm km ft mi mg kg oz lb lbs ml sec min hr hrs mph kph usd eur gbp yen percent"
UNITS = (*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_FORMS.split())
