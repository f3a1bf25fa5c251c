SELECT date, channel, spend, source_file FROM spend
