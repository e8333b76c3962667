"""Frequent function words of the languages that the corpus operators know."""

# The commonest function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it was for on are as with his they at be this from have or by one had not but what all "
    "were we when your can said there an which their if do will how up out then them so some her would him into has "
    "de la le les et des en un une du que qui dans pour par sur au aux est pas ne se ce il elle avec plus sont "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass "
    "el los las del y por con para una su al lo como mas pero sus le ya o este si porque esta entre cuando muy sin"
).split()
