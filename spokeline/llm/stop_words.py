"""Stop word lists for English, German, French and Spanish."""

ENGLISH = """
    a all an and are as at be been but by can for from had has have he her his if in is it its
    not of on or she that the their there they this to was we were which who will with would you
"""
GERMAN = """
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für
    hat ich im in ist mit nach nicht noch oder sich sie sind um und von war wie wir wird zu zum
"""
FRENCH = """
    à au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous on ont ou
    par pas plus pour que qui sa se ses son sont sur un une vous
"""
SPANISH = """
    a al como con de del el en es esta este ha la las le lo los más me no o para pero por que se
    si sin sobre su sus un una y ya
"""

STOP_WORDS = frozenset((ENGLISH + GERMAN + FRENCH + SPANISH).split())
