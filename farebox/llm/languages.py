"""Function words of the languages that the text operators know."""

#: Frequent function words by ISO 639-1 code, in lower case.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his are this at from or have an they which you "
          "were all her she there would their we him been has when who will no more if out so what up can".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat "
          "dass sie nach wird bei einer um am sind noch wie einem über so zum war haben nur oder aber vor zur bis".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son aux "
          "mais cette d'un ses on comme été nous sa même ces fait elle deux être leur si tout".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre "
          "este ya entre cuando todo esta ser son dos también fue había era muy hasta desde".split(),
}
