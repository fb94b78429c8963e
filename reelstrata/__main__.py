from reelstrata.cli import main

main()
