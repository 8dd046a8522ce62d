"""DataFrame-to-DataFrame steps: line parsing, positioning, title rules, load rules."""
