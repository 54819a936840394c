from rawtally.cli import main

main()
