"""Names of the demo topics and the sampler's settings."""

DEMO_KV = "demo-kv"  # (a,b,c) triples, null keys
DEMO_NUM = "demo-num"  # signed decimal values
DEMO_LINES = "demo-lines"  # free text
DEMO_KV_MERGED = "demo-kv-merged"
DEMO_KV_OUTPUT = "demo-kv-output"
DEMO_NUM_DOUBLED = "demo-num-doubled"
DEMO_LINES_COPY = "demo-lines-copy"
SAMPLER_GROUP = "sampler-eval"

SAMPLE_PERCENTAGE = 10  # the evaluation sample
SHIPPED_PERCENTAGE = 100  # the shipped sampler keeps every record
TRACE_STAGE = "hashing"  # stage name of the sampler's per-record trace
