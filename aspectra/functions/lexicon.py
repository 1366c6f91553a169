"""Word lists used by the text rules.

These values must stay exactly as they are for results to agree with the
labelled data's conventions; they are parameters of the text functions, so a
caller can pass other lists.
"""

# Abbreviations and chat forms, each with its expansion (space separated words).
ABBREVIATIONS = {
    "plz": "please", "ur": "your", "u": "you", "v": "very",
    "tbh": "to be honest", "ngl": "not going to lie",
    "asap": "as soon as possible", "omg": "oh my god",
    "cant": "cannot", "wont": "will not", "isnt": "is not",
    "sim": "sim", "4g": "4g", "5g": "5g",
}

# Telecom domain terms that no text rule may change or drop.
DOMAIN_TERMS = (
    "4g", "5g", "sim", "ott", "ivr", "apn", "imei",
    "volte", "wifi", "hotspot", "recharge", "prepaid", "postpaid",
)

# Negations, intensifiers and contrast words kept even though they are stopwords.
KEEP_WORDS = (
    "not", "no", "never", "very", "too", "but", "however",
    "although", "though", "yet", "only", "just",
)

# Abbreviations and common misspellings whose presence marks a text as noisy.
NOISE_WORDS = (
    "plz", "ur", "u", "v", "tbh", "ngl", "asap", "omg", "cant", "wont", "isnt",
    "intrenet", "custmer", "prblm", "reacharg", "amazng", "frustrting",
)

# The standard 179-word English stopword list (the NLTK English list), in its
# published order.  It lacks "cannot", "could", "would" and "ought".
ENGLISH_STOPWORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you",
    "you're", "you've", "you'll", "you'd", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "she's", "her", "hers",
    "herself", "it", "it's", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "that'll", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did",
    "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above",
    "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when",
    "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own",
    "same", "so", "than", "too", "very", "s", "t", "can", "will", "just",
    "don", "don't", "should", "should've", "now", "d", "ll", "m", "o", "re",
    "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn",
    "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't",
    "haven", "haven't", "isn", "isn't", "ma", "mightn", "mightn't", "mustn",
    "mustn't", "needn", "needn't", "shan", "shan't", "shouldn", "shouldn't",
    "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
)

# Header names accepted as the text column of an uploaded file, by priority.
TEXT_COLUMN_NAMES = ("feedback", "text", "review", "comment", "message")

# Cell values that mean "no value" in uploaded files.
NULL_WORDS = ("nan", "NaN", "NA", "N/A", "n/a", "NULL", "null", "None", "<NA>")

# Words written in capitals in aspect display names.
DISPLAY_UPPER = {"5g": "5G", "ott": "OTT", "sim": "SIM", "ivr": "IVR", "apn": "APN"}

# Confidence levels: (level, lower bound), highest first.
CONFIDENCE_LEVELS = (("High", 0.85), ("Medium", 0.65), ("Low", 0.0))
