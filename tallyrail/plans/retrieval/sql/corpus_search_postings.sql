{{corpus_hits}}
