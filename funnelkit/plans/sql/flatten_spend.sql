SELECT source_file, pos, date, channel, spend FROM spend_rows
