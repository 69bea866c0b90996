"""Constants shared by the operators.

Values that define the collected file formats are stated here once.
"""

# Field separator of a collected video line: space, pipe, space (a regex for ``split``).
FIELD_SEP_REGEX = r" \| "
# The same separator as plain text, used when writing lines.
FIELD_SEP = " | "

# Name of the global row in the written averages report.
GLOBAL_NAME = "GLOBALYOUTUBECHANNEL"

# Characters that separate title tokens: ASCII space, tab, line feed, vertical tab,
# form feed, carriage return, underscore and slash (a Java regex character class).
TOKEN_SPLIT_REGEX = r"[ \t\n\x0B\f\r_/]+"

# Characters a title word keeps: ASCII letters and digits.
WORD_KEEP = "A-Za-z0-9"
# Characters the original tokeniser kept by mistake: A to Z and lower-case a.
WORD_KEEP_AS_CODED = "A-Za"
# Shortest word kept.
MIN_WORD_LENGTH = 3

# Video ids per lookup request of the video platform API.
REQUEST_BATCH_SIZE = 50
# Items per page of a playlist listing.
PAGE_SIZE = 50

# Defaults of the clustering queries.
DEFAULT_K = 5
DEFAULT_SEED = 42
DEFAULT_MAX_ITER = 100
# Relative tolerance under which two distances count as a tie.
TIE_RELATIVE = 1e-9
