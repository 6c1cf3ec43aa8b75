from blockweave.cli import main

main()
